"""DataFrame -> DataFrame operators: cleaning, RFM, segments, reports, clustering."""

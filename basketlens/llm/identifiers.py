"""Find personal data by its form, and more of it by the context that known data stands in.

Emails, IP addresses, card and phone numbers of a known form are the seeds. The words before
and after a seed are patterns (``call me at _``, ``tel: _``, ``_ is my number``), and all
values that stand in the same words are instances of them. A value is a run of characters
with a digit or an at sign, or several groups of digits with spaces between (``555 0142``).
A pattern is trusted as far as the values found with it are known identifiers; a value is
trusted as far as the patterns that it was found with are. The two are scored in turns over
the graph of patterns and values of all documents. At last the values of trusted patterns
are identifiers too, whatever their form. Everything is built-in column functions.

Null and empty texts hold nothing. Repeated rows get equal results and count once in the
scores, as every distinct value does. Extra columns are ignored. An empty table gives no
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import saved

KINDS = ("email", "ip", "card", "phone")
# possessive repeats never step back, so long runs of digits or letters take linear time; an
# email starts where a run of its characters does, or where the email before it has ended
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# a group of digits ends where no letter and no further part of a time, an address or a number follows
GROUP = r"[0-9][0-9()./+-]*+(?![\p{L}@_]|[:,][0-9A-Fa-f:])"
VALUE = (r"(?<![^\s\"'<>:=#])(?:[+(]*+" + GROUP + r"(?:\x20\(?+" + GROUP + r")*+"
         r"|[^\s\"'<>:=#0-9@]*+[0-9@](?:[^\s\"'<>:=#]|:(?=[0-9A-Fa-f:]))*+)")
WORD = r"[\p{L}\p{M}]++[:=#]?|0"  # 0 stands for another value, or an end of the text
WORDS = (2, 3)  # a single word says too little, unless it is a label
NEARBY = 80  # characters that are searched for these words
ROUNDS = 3
TRUSTED = 0.6
SUPPORT = 3
CHUNKS = (16384, 256)


def luhn(digits: Column) -> Column:
    """Whether a string of digits has the check digit of card numbers."""
    figures = F.transform(F.split(F.reverse(digits), ""), lambda x: F.try_to_number(x, F.lit("9")).cast("int"))
    weighed = F.transform(figures, lambda x, i: F.when(i % 2 == 0, x).otherwise(
        F.when(x > 4, 2 * x - 9).otherwise(2 * x)))
    return F.aggregate(weighed, F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0))) % 10 == 0


def valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda x: F.regexp_replace(x, "^0+", "").rlike(
            "^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def located(text: Column, form: str) -> Column:
    """The matches of a form as structs of ``start``, ``end`` (code points) and ``found``."""
    return placed(F.regexp_extract_all(text, F.lit(form), F.lit(0)), F.split(text, form, -1))


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def placed(matches: Column, gaps: Column) -> Column:
    """Matches with their places, which follow from the gaps between them. To add to an array or
    to cut a piece from it copies all of it, so they are laid out in chunks of chunks."""
    spans = "array<struct<start:int,end:int,found:string>>"

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        return F.struct(end.alias("at"), F.concat(state["all"], F.array(F.struct(
            start.alias("start"), end.alias("end"), part["found"].alias("found")))).alias("all"))

    def lay_out(parts: Column, at: Column, sizes: tuple[int, ...]) -> Column:
        if not sizes:
            return F.aggregate(parts, F.struct(at.alias("at"), F.array().cast(spans).alias("all")), add)

        def add_chunk(state: Column, first: Column) -> Column:
            chunk = once(F.slice(parts, first, sizes[0]), lambda part: lay_out(part, state["at"], sizes[1:]))
            return once(chunk, lambda x: F.struct(
                x["at"].alias("at"), F.concat(state["all"], F.array(x["all"])).alias("all")))

        firsts = F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1)), F.lit(sizes[0]))
        nothing = F.struct(at.alias("at"), F.array().cast(f"array<{spans}>").alias("all"))
        return F.aggregate(firsts, nothing, add_chunk, lambda state: F.struct(
            state["at"].alias("at"), F.flatten(state["all"]).alias("all")))

    parts = F.arrays_zip(matches.alias("found"), gaps.alias("gap"))
    return once(F.filter(parts, lambda x: x["found"].isNotNull()),
                lambda found: lay_out(found, F.lit(0), CHUNKS))["all"]


def known_spans(text: Column) -> Column:
    """All spans of a known form, one array for each of KINDS: structs of ``kind`` (its place in
    KINDS), ``start`` and ``end``, in the order of the text."""
    def of(number: int, kind: str) -> Column:
        found = F.filter(located(text, FORMS[kind]), lambda x: valid(kind, x["found"]))
        return F.transform(found, lambda x: F.struct(F.lit(number).alias("kind"), x["start"].alias("start"),
                                                     x["end"].alias("end")))
    return F.array(*[of(i, kind) for i, kind in enumerate(KINDS)])


def overlapping(known: Column, start: Column, end: Column) -> Column:
    """The first kind that has a known span between ``start`` and ``end``, or null. Spans of one
    kind stand in order, so halving finds the first one that ends after ``start``."""
    def of(spans: Column) -> Column:
        def halve(state: Column, _: Column) -> Column:
            middle = F.floor((state["low"] + state["high"]) / 2).cast("int")
            after = F.get(spans, middle)["end"] > start
            return F.when(state["low"] >= state["high"], state).when(
                after, F.struct(state["low"].alias("low"), middle.alias("high"))).otherwise(
                F.struct((middle + 1).alias("low"), state["high"].alias("high")))

        steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(spans) + F.lit(1.0))).cast("int"))
        whole = F.struct(F.lit(0).alias("low"), F.size(spans).alias("high"))
        found = F.get(spans, F.aggregate(steps, whole, halve, lambda state: state["low"]))
        return F.when(found["start"] < end, found["kind"])

    return F.get(F.array_compact(F.transform(F.filter(known, lambda spans: F.size(spans) > 0), of)), F.lit(0))


def values_in_context(matches: Column, gaps: Column) -> Column:
    """All values, from the matches of their form and the gaps between: structs of ``start``,
    ``end``, ``value`` and the ``patterns`` that it stands in."""
    parts = F.arrays_zip(placed(matches, gaps).alias("at"), gaps.alias("before"),
                         F.slice(gaps, 2, F.size(gaps)).alias("after"))

    def words(gap: Column) -> Column:
        return F.regexp_extract_all(F.regexp_replace(F.lower(gap), r"[\s\"'.]++(?=[:=#])", ""), F.lit(WORD), F.lit(0))

    def of(x: Column) -> Column:
        whole = F.rtrim(x["at"]["found"], F.lit(".,;!?)"))
        value = F.regexp_replace(whole, r"^\((?=[^)]*$)", "")
        start = x["at"]["start"] + F.length(whole) - F.length(value)
        before = words(F.right(F.concat(F.lit("0 "), x["before"]), F.lit(NEARBY)))
        after = words(F.left(F.concat(x["after"], F.lit(" 0")), F.lit(NEARBY)))
        label = F.element_at(before, -1)
        patterns = [F.when(label.rlike("[:=#]$"), F.concat(label, F.lit(" _")))]
        for n in WORDS:
            patterns += [F.when(F.size(before) >= n, F.concat(F.array_join(F.slice(before, -n, n), " "), F.lit(" _"))),
                         F.when(F.size(after) >= n, F.concat(F.lit("_ "), F.array_join(F.slice(after, 1, n), " ")))]
        return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"),
                        F.array_compact(F.array(*patterns)).alias("patterns"))

    return F.transform(F.filter(parts, lambda x: x["at"].isNotNull()), of)


def trusted_patterns(values: DataFrame, rounds: int = ROUNDS, support: int = SUPPORT) -> DataFrame:
    """``pattern``, ``kind`` and ``trust`` from rows of ``pattern``, ``value`` and the ``kind`` of
    values that are seeds. Only patterns with at least ``support`` distinct seeds are scored."""
    edges = saved(values.groupBy("pattern", "value").agg(F.max("kind").alias("seed")))
    size = edges.groupBy("pattern").agg(F.count("*").alias("values"))
    seeds = edges.where("seed is not null")
    kinds = saved(seeds.groupBy("pattern", F.col("seed").alias("kind")).agg(F.count("*").alias("seeds")).where(
        F.col("seeds") >= support).join(size, "pattern"))
    patterns = kinds.withColumn("trust", F.col("seeds") / F.col("values"))
    others = saved(edges.where("seed is null").drop("seed").join(kinds, "pattern"))
    for _ in range(rounds - 1):
        scores = others.select("pattern", "kind", "value").join(patterns.select("pattern", "kind", "trust"),
                                                                ["pattern", "kind"])
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9)))))
        instances = saved(scores.groupBy("kind", "value").agg((1 - doubt).alias("score")))
        gained = others.join(instances, ["kind", "value"]).groupBy("pattern", "kind").agg(
            F.sum("score").alias("gained"))
        patterns = saved(kinds.join(gained, ["pattern", "kind"], "left").withColumn(
            "trust", (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / F.col("values")))
    return patterns.select("pattern", "kind", "trust")


def find_identifiers(docs: DataFrame, rounds: int = ROUNDS, trusted: float = TRUSTED,
                     support: int = SUPPORT) -> DataFrame:
    """``doc_id``, ``known`` (spans of a known form) and ``learned`` (those found by context that
    overlap no known one), both arrays of ``kind``, ``start`` and ``end``."""
    text = F.coalesce("text", F.lit(""))
    held = F.when(text.rlike("[0-9@]"), text).otherwise("")  # a quick look spares most texts the search
    cut = docs.select("doc_id", F.xxhash64("text").alias("content"), known_spans(text).alias("by_kind"),
                      F.regexp_extract_all(held, F.lit(VALUE), F.lit(0)).alias("matches"),
                      F.split(held, VALUE, -1).alias("gaps"))
    marked = saved(cut.select("doc_id", "content", "by_kind",
                              values_in_context(F.col("matches"), F.col("gaps")).alias("values")).select(
        "doc_id", "content", F.flatten("by_kind").alias("known"), F.transform("values", lambda v: v.withField(
            "kind", overlapping(F.col("by_kind"), v["start"], v["end"]))).alias("values")))
    values = saved(marked.select("doc_id", "content", F.explode("values").alias("v")).select(
        "doc_id", "content", "v.start", "v.end", "v.value", "v.kind", F.explode("v.patterns").alias("pattern")))
    patterns = trusted_patterns(values.select("pattern", "value", "kind"), rounds, support).where(
        F.col("trust") >= trusted).withColumnRenamed("kind", "as_kind")
    learned = values.where("kind is null").join(patterns, "pattern").groupBy(
        F.col("doc_id").alias("id"), F.col("content").alias("its"), "start", "end").agg(
        F.max(F.struct("trust", "as_kind"))["as_kind"].alias("kind")).groupBy("id", "its").agg(
        F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("learned"))
    nothing = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("content") == F.col("its"))
    return marked.join(learned, same, "left").select("doc_id", "known", F.coalesce("learned", nothing).alias("learned"))


def described(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind and place, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1), x["start"], x["end"])), ",")

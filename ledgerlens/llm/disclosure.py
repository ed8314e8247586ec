"""Personal data in texts: what patterns find, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and telephone numbers. A name beside an
address can reveal it even when the address is gone. So corpus co-occurrence estimates how much of
a value's information a term in the same text carries: their pointwise mutual information over the
value's own information content, 1 where the term appears only with the value. Terms above
``generalise`` are replaced by a placeholder, those above ``remove`` are dropped, in every text.

A null text is empty and has no spans. Equal rows get equal spans. An empty table gives no rows.
Positions count code points from 0, the end is exclusive. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import table_path
from ledgerlens.sources.workspace import materialize

#: A match can start only where a run starts or the last match ended; this keeps long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IP_PARTS = r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.|$)){4}$"
BEFORE_TERM, AFTER_TERM = r"(?<![\p{L}\p{N}@._-])", r"(?![\p{L}\p{N}@_]|[.-][\p{L}\p{N}])"
TERM = BEFORE_TERM + r"\p{L}{3,}+" + AFTER_TERM
#: Longs in the filter of telling terms, enough for some ten thousand. More let more texts through to the join.
FILTER_WORDS = 1 << 13
#: Longer lists of spans are built in pieces.
PIECE = 256
SPAN = "array<struct<start:bigint,end:bigint,value:string>>"


def no_spans() -> Column:
    return F.expr(f"cast(array() as {SPAN})")


def once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out a single time however often it appears there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def build_spans(items: Column, step, piece: int = PIECE) -> Column:
    """Spans built from ``items`` one after another, where ``step`` appends to the spans so far or replaces the last.

    It works through ``piece`` items at a time, handing only the last span on, so no step copies a long array.
    """
    def extend(done, some):
        last = F.element_at(done, -1)
        return F.concat(done, F.array(F.aggregate(some, F.slice(last, F.greatest(F.size(last), F.lit(1)), F.lit(1)), step)))

    def build(all_):
        pieces = F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / piece).cast("int")),
                             lambda k: F.slice(all_, k * piece + 1, F.lit(piece)))
        # But for the last, every part ends with the span that it handed on.
        whole = once(F.aggregate(pieces, F.array(no_spans()), extend), lambda parts: F.flatten(F.transform(
            parts, lambda part, i: F.slice(part, F.lit(1), F.size(part) - F.when((i < F.size(parts) - 1) & (F.size(part) > 0), 1).otherwise(0)))))
        return F.when(F.size(all_) > piece, whole).otherwise(F.aggregate(all_, no_spans(), step))

    return once(items, build)


def last_end(spans: Column) -> Column:
    """Where the last span ends, 0 if there is none."""
    return F.coalesce(F.get(spans, F.size(spans) - 1)["end"], F.lit(0).cast("long"))


def match_spans(text: Column, pattern: str | Column) -> Column:
    """Where ``pattern`` matches, from left to right, as start, end and value.

    The pieces between the matches and the matches themselves add up to the positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    pieces = F.zip_with(gaps, matches, lambda gap, value: F.struct(F.length(gap).cast("long").alias("gap"), value.alias("value")))

    def step(done, piece):
        begin = last_end(done) + piece["gap"]
        span = F.struct(begin.alias("start"), (begin + F.length(piece["value"])).alias("end"), piece["value"].alias("value"))
        return F.concat(done, F.array(span))

    # Nested, so that texts without a match are searched once only.
    found = F.when(F.size(matches) > PIECE, build_spans(pieces, step)).otherwise(F.aggregate(pieces, no_spans(), step))
    return F.when(F.rlike(text, F.lit(pattern)), found).otherwise(no_spans())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(IP_PARTS),
    "card": lambda v: F.call_function("luhn_check", _digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def pattern_spans(text: Column, kind: str) -> Column:
    """The spans of one kind of personal data; matches that fail its check are dropped."""
    return F.filter(match_spans(text, PATTERNS[kind]), lambda span: CHECKS[kind](span["value"]))


def _mention(window: int):
    """A value with the hash of the text on either side of it."""
    def mention(s):
        left_at = F.greatest(s["start"] - window, F.lit(0))
        return F.struct(s["value"].alias("value"), F.xxhash64(
            F.substring("body", left_at.cast("int") + 1, (s["start"] - left_at).cast("int")),
            F.substring("body", s["end"].cast("int") + 1, F.lit(window))).alias("around"))
    return mention


def _place(term: Column, i: Column) -> Column:
    """A term with the hash of up to three terms on either side of it."""
    first = F.greatest(i - 2, F.lit(1))
    return F.struct(term.alias("term"), F.xxhash64(F.slice("words", first, i + 5 - first)).alias("around"))


def telling_terms(found: DataFrame, window: int, prior: float, generalise: float, remove: float) -> DataFrame:
    """``term`` and what to ``put`` in its place, for every term that gives a value away.

    Frequencies are numbers of documents. A pair is as sure as it is repeated: it counts once for
    each new surroundings of both its value and its term, so copies of a text prove nothing. The
    first time only raises the question. The others count against ``prior`` more that would be chance.
    """
    lowered = F.transform(F.regexp_extract_all("body", F.lit(TERM), F.lit(0)), lambda t: F.lower(t))
    held = materialize(
        found.where(F.size(F.concat(*PATTERNS)) > 0)
        .select("body", F.array_distinct(F.transform(F.concat(*PATTERNS), _mention(window))).alias("mentions"))
        .groupBy("body", "mentions").agg(F.count("*").alias("copies")).select("mentions", "copies", lowered.alias("words")),
        "disclosure-texts")
    by_value = held.select("copies", "words", F.explode(F.array_distinct("mentions.value")).alias("value"))
    by_mention = held.select("words", F.explode("mentions").alias("m")).select("words", "m.value", "m.around")
    # A value with one surroundings can't repeat a pair.
    repeated = by_mention.groupBy("value").agg(F.count_distinct("around").alias("n")).where("n > 1").select("value")
    values = materialize(
        by_value.groupBy("value").agg(F.sum("copies").alias("with_value")).join(repeated, "value"), "disclosure-values")
    together = (
        by_value.join(values, "value").select("value", "with_value", "copies", F.explode(F.array_distinct("words")).alias("term"))
        .groupBy("value", "with_value", "term").agg(F.sum("copies").alias("together")))
    with_term = found.select(F.explode(F.array_distinct(lowered)).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    content = F.log(F.col("total") / F.col("with_value"))
    pairs = materialize(
        together.join(with_term, "term").join(F.broadcast(found.agg(F.count("*").alias("total")))).where("total > with_value")
        .withColumn("disclosure", 1 + F.log(F.col("together") / F.col("with_term")) / content)
        .where(F.col("disclosure") >= generalise), "disclosure-pairs")
    asked = pairs.select("value").distinct()
    surroundings = (
        by_mention.join(asked, "value", "left_semi")
        .select("value", F.explode(F.array_distinct("words")).alias("term"), F.lit(True).alias("of_value"), "around")
        .unionByName(by_value.join(asked, "value", "left_semi").select("value", F.explode(F.transform("words", _place)).alias("p"))
                     .select("value", "p.term", F.lit(False).alias("of_value"), "p.around"))
        .join(pairs.select("value", "term"), ["value", "term"], "left_semi").distinct()
        .groupBy("value", "term").agg(F.least(F.count_if("of_value"), F.count_if(~F.col("of_value"))).alias("times")))
    again = F.col("times") - 1
    sure = (again + prior * F.col("with_value") / F.col("total")) / (again + prior)
    return (
        pairs.join(surroundings, ["value", "term"]).withColumn("disclosure", F.col("disclosure") + F.log(sure) / content)
        .groupBy("term").agg(F.max("disclosure").alias("disclosure")).where(F.col("disclosure") >= generalise)
        .select("term", F.when(F.col("disclosure") >= remove, "").otherwise("<term>").alias("put")))


def _bits(term: Column) -> list[Column]:
    """The places of a term in the filter."""
    return [F.pmod(F.xxhash64(term, F.lit(n)), F.lit(FILTER_WORDS * 64)) for n in range(3)]


def term_filter(terms: DataFrame) -> DataFrame:
    """One row: a Bloom filter of the column ``term``, of the same size however many there are."""
    words = terms.select(F.explode(F.array(*_bits(F.col("term")))).alias("bit")) \
        .groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("word"))
    every = terms.sparkSession.range(FILTER_WORDS).withColumnRenamed("id", "at").join(words, "at", "left")
    return every.agg(F.transform(F.array_sort(F.collect_list(F.struct("at", F.coalesce("word", F.lit(0)).alias("word")))), lambda w: w["word"]).alias("words"))


def with_spans(docs: DataFrame, window: int = 64, prior: float = 0.5, generalise: float = 0.8,
               remove: float = 0.95) -> DataFrame:
    """``row`` (the whole input row), ``body`` (its text), one array of spans per kind, and ``terms``.

    ``terms`` are all places of telling terms outside the other spans, also in texts without the value. A
    filter of the telling terms picks the texts that may hold one; only these are joined with the terms.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("text"), F.lit("")).alias("body"))
    kinds = [pattern_spans(F.col("body"), k).alias(k) for k in PATTERNS]
    telling = materialize(telling_terms(rows.select("row", "body", *kinds), window, prior, generalise, remove), "disclosure-telling")
    known = materialize(term_filter(telling), "disclosure-filter").scalar()

    def maybe(term):
        first, second, third = [F.getbit(F.get("known", F.shiftright(bit, 6).cast("int")), bit % 64) == 1 for bit in _bits(F.lower(term))]
        return first & second & third

    marked = rows.withColumn("known", known).select(
        "row", "body", F.filter(F.array_distinct(F.regexp_extract_all("body", F.lit(TERM), F.lit(0))), maybe).alias("hits"))
    plain = marked.where(F.size("hits") == 0).select("row", "body", *kinds, no_spans().alias("terms"))
    found = marked.where(F.size("hits") > 0)
    told = materialize(
        found.select(F.xxhash64("body").alias("body_hash"), F.length("body").alias("body_length"), F.explode("hits").alias("spelled"))
        .join(telling, F.lower("spelled") == F.col("term")).groupBy("body_hash", "body_length")
        .agg(F.collect_set(F.struct("spelled", "put")).alias("told")), "disclosure-terms")
    same = (F.xxhash64("body") == F.col("body_hash")) & (F.length("body") == F.col("body_length"))
    pattern = F.concat(F.lit(BEFORE_TERM + "(?:"), F.array_join("told.spelled", "|"), F.lit(")" + AFTER_TERM))

    def free(s):
        return ~F.exists(F.concat(*PATTERNS), lambda p: (p["start"] < s["end"]) & (s["start"] < p["end"]))

    terms = F.transform(F.filter(match_spans(F.col("body"), pattern), free), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.element_at(F.map_from_entries("told"), s["value"]).alias("value")))
    # The same join at every size: a table of terms that is small enough to send around today won't stay so.
    joined = found.select("row", "body").join(told.hint("merge"), same, "left").select("row", "body", "told", *kinds)
    return plain.union(joined.select("row", "body", *PATTERNS, F.when(F.col("told").isNull(), no_spans()).otherwise(terms).alias("terms")))


def sanitise(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, and telling terms by ``<term>``
    or nothing. Spans that overlap are replaced as one. Texts without any stay as they are."""
    def labelled(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(f"<{kind}>").alias("value")))

    found = with_spans(docs, **options).withColumn("all", F.array_sort(F.concat(*[labelled(k) for k in PATTERNS], "terms")))

    def join(done, s):
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"), last["value"].alias("value"))
        overlaps = (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] > s["start"])
        return F.when(overlaps, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))) \
            .otherwise(F.concat(done, F.array(s)))

    apart = found.withColumn("all", build_spans(F.col("all"), join))

    def piece(s, i):
        begin = F.coalesce(F.get("all", i - 1)["end"], F.lit(0)).cast("int")
        return F.concat(F.substring("body", begin + 1, s["start"].cast("int") - begin), s["value"])

    tail = F.substring("body", F.element_at("all", -1)["end"].cast("int") + 1, F.length("body"))
    text = F.when(F.size("all") > 0, F.concat(F.array_join(F.transform("all", piece), ""), tail)).otherwise(F.col("row.text"))
    return apart.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate personal data in every document, telling terms included."""
    found = with_spans(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))

    def listed(spans: str, kind: str) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    base = F.concat(*[listed(k, k) for k in PATTERNS])
    return found.select(
        "row.doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, listed("terms", "term")), ",").alias("spans"))

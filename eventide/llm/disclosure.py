"""Personal data in texts, and terms that give it away.

Addresses, card and phone numbers are found by pattern. Around them stand terms that can reveal whose they are. How
much a term tells is estimated from the corpus: the mutual information of term and value, as a share of what knowing
the value itself would tell. Terms above a threshold are treated as personal data as well. All of it is built-in
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.joins import bounded_broadcast
from eventide.llm.rows import stored

# Kinds of personal data, in the order they are reported, and their patterns. Possessive quantifiers stand where
# giving back characters could never help, so that long runs take neither stack nor time; for the same reason a match
# begins at the start of a run of its characters, or where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SUPPORT = 3  # different texts that must hold a term beside the same value before it is removed from all texts
CONTEXT = 80  # characters on each side of a value whose words may give it away
MIN_SHARE = 0.75  # of a value's information that a term may not disclose
BROADCAST_TERMS = 1_000_000  # revealing terms that every task may hold; more are joined by a shuffle
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"  # scripts without spaces between words
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit: from the right, every second one counts double."""
    def worth(d: Column, i: Column) -> Column:
        n = d.cast("int")
        return F.when(i % 2 == 0, n).otherwise(F.when(n > 4, 2 * n - 9).otherwise(2 * n))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.length(_digits(value))
    if kind == "ip":  # leading zeros don't count
        return F.forall(F.split(value, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) & F.forall(
            F.split(value, r"\."), lambda p: F.coalesce(F.right(p, F.lit(3)).cast("int"), F.lit(0)) <= 255)
    if kind == "card":
        return digits.between(16, 19) & _luhn(_digits(value))
    return digits.between(8, 15) if kind == "phone" else F.lit(True)


def _matches(text: Column, pattern: Column, kind: str) -> Column:
    """The matches of a pattern in a text, in order, as (kind, start, end, value); positions count characters.

    The pieces between matches say where these begin.
    """
    found, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.transform(F.split(text, pattern), lambda x: F.length(x))
    none = F.array().cast("array<int>")
    starts = F.aggregate(
        F.zip_with(F.slice(between, F.lit(1), F.size(found)), F.transform(found, lambda x: F.length(x)), lambda gap, n: F.struct(gap.alias("gap"), n.alias("n"))),
        F.struct(F.lit(0).alias("at"), none.alias("starts")),
        lambda acc, x: F.struct((acc["at"] + x["gap"] + x["n"]).alias("at"), F.concat(acc["starts"], F.array(acc["at"] + x["gap"])).alias("starts")),
        lambda acc: acc["starts"])
    return F.zip_with(found, starts, lambda v, s: F.struct(F.lit(kind).alias("kind"), s.alias("start"), (s + F.length(v)).alias("end"), v.alias("value")))


def personal_data(text: Column) -> Column:
    """All personal data of a text, by kind, then place: an array of (kind, start, end, value)."""
    empty = F.array().cast(SPANS)

    def of(kind: str) -> Column:
        pattern = F.lit(PATTERNS[kind])
        sign = {"email": "@", "phone": "+"}.get(kind)
        may = F.contains(text, F.lit(sign)) if sign else F.regexp_like(text, pattern)
        return F.when(may, F.filter(_matches(text, pattern, kind), lambda m: _valid(kind, m["value"]))).otherwise(empty)

    return F.concat(*map(of, PATTERNS))


def terms(text: Column) -> Column:
    """The distinct lower-case words of a text, of two letters or more.

    In scripts without spaces between words, each two neighbouring letters are one.
    """
    low = F.lower(text)
    pairs = F.regexp_extract_all(low, F.lit(f"(?=([{UNSPACED}]{{2}}))"), F.lit(1))
    mixed = F.concat(F.split(low, f"(?:[^\\p{{L}}]|[{UNSPACED}])+"), pairs)
    found = F.when(F.regexp_like(low, F.lit(r"[^\x{0}-\x{DFF}]")), mixed).otherwise(F.split(low, r"[^\p{L}]+"))
    return F.array_distinct(F.filter(found, lambda w: F.length(w) > 1))


def _term_pattern(terms: Column) -> Column:
    """A pattern for any of some terms, as whole words. Pairs of letters without spaces count where they overlap, too."""
    def one(term: Column) -> Column:
        first, second = F.substring(term, 1, 1), F.substring(term, 2, 1)
        pair = F.concat(first, F.lit("(?="), second, F.lit(")|(?<="), first, F.lit(")"), second)
        letter = f"[\\p{{L}}&&[^{UNSPACED}]]"
        return F.when(F.regexp_like(term, F.lit(f"[{UNSPACED}]")), pair).otherwise(F.concat(F.lit(f"(?<!{letter})"), term, F.lit(f"(?!{letter})")))

    return F.concat(F.lit("(?iu)(?:"), F.array_join(F.transform(terms, one), "|"), F.lit(")++"))


def revealing_terms(texts: DataFrame) -> DataFrame:
    """The terms in ``texts`` (text, without nulls) that disclose at least MIN_SHARE of a value they stand near.

    Of N documents, n(v) hold the value, n(t) the term and n(v, t) both, close together. Then the term tells
    log(N n(v, t) / (n(v) n(t))) of the log(N / n(v)) that the value is worth. Values that stand in one text are judged
    like all others. As few texts may meet by chance, n(t) counts one text more than there is, which holds the term
    without the value, with as many copies as those that hold both.

    Returns term and same: null if SUPPORT different texts hold the term beside one value, so that it is taken to reveal
    that value wherever it stands; else the key of a text (its xxhash64) in which it stands beside a value it reveals.
    One text is no evidence about others.
    """
    total = texts.count()
    spans = texts.select("text", personal_data(F.col("text")).alias("spans")).filter(F.size("spans") > 0)
    before = F.least(F.col("span.start"), F.lit(CONTEXT))
    context = F.concat_ws(" ", F.substring("text", F.col("span.start") - before + 1, before), F.substring("text", F.col("span.end") + 1, F.lit(CONTEXT)))
    near = spans.select("text", F.monotonically_increasing_id().alias("row"), F.explode("spans").alias("span")).select(
        "row", F.xxhash64("text").alias("same"), F.col("span.value").alias("value"), terms(context).alias("terms"))
    near = stored(near, "contexts")
    of_value = near.groupBy("value").agg(F.count_distinct("row").alias("n_value"))
    both = near.select("value", "row", "same", F.explode("terms").alias("term")).groupBy("value", "term").agg(
        F.count_distinct("row").alias("n_both"), F.count_distinct("same").alias("texts"), F.array_distinct(F.array(F.min("same"), F.max("same"))).alias("own"))
    of_term = texts.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    n_term = F.col("n_term") + F.col("n_both") / F.col("texts")
    worth = F.nullif(F.log(F.lit(total) / F.col("n_value")), F.lit(0.0))  # a value that all texts hold is worth nothing
    told = F.log(F.lit(total) * F.col("n_both") / (F.col("n_value") * n_term)) / worth
    everywhere = F.array(F.lit(None).cast("long"))
    where = F.when(F.col("texts") >= SUPPORT, everywhere).otherwise(F.col("own"))  # fewer than three texts are the least and the largest
    return (both.join(of_value, "value").join(of_term, "term").filter(told >= MIN_SHARE)
            .select("term", F.explode(where).alias("same")).distinct())


def _holding(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """A row for each text and each ``wanted`` term in it. Few terms are looked up where the texts lie."""
    held = texts.select(*(c for c in texts.columns if c != "text"), F.explode(terms(F.col("text"))).alias("term"))
    return held.join(bounded_broadcast(wanted, BROADCAST_TERMS), "term", "left_semi")


def _masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; a term is removed. Overlapping spans count as one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    last = F.array_append(ordered, F.struct(F.length(text).alias("start"), F.length(text).alias("end"), F.lit("term").alias("kind")))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        name = F.when((s["kind"] == "term") | (s["start"] < acc["at"]), F.lit("")).otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["parts"], F.array(gap, name)).alias("parts"))

    return F.aggregate(last, begin, step, lambda acc: F.array_join(acc["parts"], ""))


def sanitise(docs: DataFrame) -> DataFrame:
    """Find personal data and the terms that reveal it in ``docs`` (doc_id, text).

    Returns doc_id, spans, an array of (kind, start, end, value) by kind, then start, with revealing terms last as
    kind ``term``, and sanitised, the text with personal data generalised to its kind and revealing terms removed. A term
    that reveals a value of one or two texts is removed there only.
    A null text is an empty one without spans; rows that repeat a doc_id are all returned.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    revealing = stored(revealing_terms(texts.select("text")), "revealing-terms")
    held = _holding(texts.select(F.xxhash64("text").alias("same"), "text"), revealing.filter("same is null").select("term"))
    held = held.unionByName(revealing.filter("same is not null")).groupBy("same").agg(F.collect_set("term").alias("terms"))
    held = stored(held, "texts-with-terms")
    small = (held.agg(F.sum(F.size("terms"))).first()[0] or 0) <= BROADCAST_TERMS
    marked = texts.withColumn("same", F.xxhash64("text")).join(F.broadcast(held) if small else held, "same", "left")
    pattern = _term_pattern(F.col("terms"))
    found = F.when(F.col("terms").isNotNull(), _matches(F.col("text"), pattern, "term")).otherwise(F.array().cast(SPANS))
    marked = marked.select("doc_id", "text", F.concat(personal_data(F.col("text")), found).alias("spans"))
    return marked.select("doc_id", "spans", _masked(F.col("text"), F.col("spans")).alias("sanitised"))

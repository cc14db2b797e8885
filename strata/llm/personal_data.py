"""Personal data: fixed patterns, and identifiers found by their context.

E-mail and IP addresses, payment cards and phone numbers are matched by fixed
patterns and checks.  These seeds then teach the search which contexts announce
an identifier.  Each word with a digit is an instance, and the word before it
is its pattern.  Patterns are scored by the share of their instances that are
known, instances by the patterns that they follow, in turns.  Patterns that
stay close to certain, from many different seeds, mark the words that follow
them elsewhere.

Everything is built from Spark's own functions.  Positions count code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import if_small, kept

KINDS = ["email", "ip", "card", "phone"]
# A match starts at the beginning of a run of allowed characters or right after
# the last match; the possessive quantifiers keep long runs linear.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# Single separators between digits are first replaced by this character.
JOINT = "\u0001"
CARD = f"[0-9][0-9{JOINT}]*[0-9]"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
WORD = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
# Most words before another lie whole within so many characters; else the whole text before it is searched.
CONTEXT_CHARS = 48
SPANS = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str) -> Column:
    """Start, end and value of each match of a pattern, from left to right."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    lengths = F.zip_with(F.slice(between, 1, F.size(found)), found,
                         lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(done: Column, item: Column) -> Column:
        first = done["at"] + item["gap"]
        end = first + F.length(item["value"])
        span = F.struct(first.alias("start"), end.alias("end"), item["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    return F.aggregate(lengths, start, step, lambda done: done["spans"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    backwards = F.split(F.reverse(number), "")
    doubled = F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                          .otherwise((2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def base_spans(text: Column) -> dict[str, Column]:
    """Valid matches of each kind; texts without its telling character are not searched."""
    none = F.array().cast(SPANS)
    joined = F.regexp_replace(F.translate(text, JOINT, "\u0002"), "(?<=[0-9])[ -](?=[0-9])", JOINT)
    size = lambda span: F.length(digits(span["value"]))
    has_digits = text.rlike("[0-9]")
    return {
        "email": F.when(text.contains("@"), matches(text, EMAIL)).otherwise(none),
        "ip": F.when(has_digits, F.filter(matches(text, IP), lambda s: F.forall(
            F.split(s["value"], r"\."), lambda part: part.rlike(BYTE)))).otherwise(none),
        "card": F.when(has_digits, F.filter(matches(joined, CARD), lambda s: F.when(
            size(s).between(13, 19), passes_luhn(digits(s["value"]))).otherwise(False))).otherwise(none),
        "phone": F.when(text.contains("+"), F.filter(
            matches(text, PHONE), lambda s: size(s).between(9, 15))).otherwise(none),
    }


def context_words(text: Column) -> Column:
    """Words with a digit; ``before`` is the word before each, in lower case and with all digits as 0."""
    near = lambda w: F.substring(text, F.greatest(F.lit(1), w["start"] + 1 - CONTEXT_CHARS),
                                 F.least(w["start"], F.lit(CONTEXT_CHARS)))
    lead = lambda w: F.when(near(w).rlike(r"\s\S++\s*+$"), near(w)).otherwise(F.substring(text, F.lit(1), w["start"]))
    last = lambda part: F.lower(F.regexp_extract(part, r"(?<!\S)(\S++)\s*+$", 1))
    return F.transform(matches(text, WORD), lambda w: F.struct(
        w["start"].alias("start"), w["end"].alias("end"), w["value"].alias("value"),
        F.regexp_replace(last(lead(w)), "[0-9]", "0").alias("before")))


def learn_patterns(words: DataFrame, rounds: int = 3, least_seeds: int = 20, sure: float = 0.9) -> DataFrame:
    """Patterns that announce an identifier: ``before`` and ``kind``.

    ``words`` has ``before``, ``value`` and ``kind``, null unless the word is
    part of a seed; then ``value`` is the whole seed.  A pattern's score for a kind is the mean of what is known of
    its instances, with four doubtful ones added; an instance that is no seed
    is as good as the best pattern it follows.
    """
    edges = kept(words.where("before <> ''").groupBy("before", "value").agg(F.max("kind").alias("kind")))
    support = edges.where("kind IS NOT NULL").groupBy("before", "kind").agg(F.count("*").alias("seeds"))
    open_patterns = kept(support.where(F.col("seeds") >= least_seeds).select("before", F.col("kind").alias("of")))
    graph = kept(edges.join(if_small(open_patterns), "before"))
    belief = F.col("kind").eqNullSafe(F.col("of")).cast("double")
    scored = graph.withColumn("belief", belief)
    for _ in range(rounds):
        patterns = kept(scored.groupBy("before", "of").agg((F.sum("belief") / (F.count("*") + 4)).alias("score")))
        best = graph.join(if_small(patterns), ["before", "of"]).groupBy("value", "of").agg(F.max("score").alias("best"))
        scored = (graph.join(best, ["value", "of"])
                  .withColumn("belief", F.when(F.col("kind").isNull(), F.col("best")).otherwise(belief)))
    return patterns.where(F.col("score") >= sure).groupBy("before").agg(F.max_by("of", "score").alias("kind"))


def _named(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(KINDS.index(kind)).alias("order"), s["start"].alias("start"),
                                                 s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")))


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find(docs: DataFrame) -> DataFrame:
    """Spans of personal data: ``doc_id``, ``text_key``, the arrays ``base`` and ``spans``.

    ``spans`` holds the base spans and those found by context, in the order of
    ``KINDS`` and then of their start.  A null text counts as empty and has
    none.  Repeated rows give repeated rows; ``text_key`` tells apart rows with
    the same id and different texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    read = docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.alias("text"))
    found = kept(read.select("doc_id", "text_key", F.concat(*[
        _named(spans, kind) for kind, spans in base_spans(F.col("text")).items()]).alias("base"),
                             F.when(F.col("text").rlike("[0-9]"), context_words(F.col("text"))).alias("words")))
    words = found.where("size(words) > 0").select("doc_id", "text_key", "base", F.explode("words").alias("word"))
    inside = F.filter("base", lambda s: (s["start"] < F.col("word.end")) & (s["end"] > F.col("word.start")))
    seed = F.get(inside, F.lit(0))
    words = kept(words.distinct().select("doc_id", "text_key", "word.start", "word.end", "word.before", seed["kind"].alias("kind"),
                                         F.coalesce(seed["value"], F.col("word.value")).alias("value")))
    more = (words.where("kind IS NULL").drop("kind").join(if_small(kept(learn_patterns(words))), "before")
            .select("doc_id", "text_key", F.struct(
                (F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")) - 1).cast("int").alias("order"),
                "start", "end", "kind", "value").alias("span"))
            .groupBy("doc_id", "text_key").agg(F.collect_list("span").alias("more")))
    return (found.join(if_small(kept(more)), ["doc_id", "text_key"], "left")
            .select("doc_id", "text_key", "base",
                    F.when(F.col("more").isNull(), F.col("base"))
                    .otherwise(F.array_sort(F.concat("base", "more"))).alias("spans")))


def summary(found: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the base spans, and all spans as text."""
    return found.select("doc_id", *map(_count, KINDS), F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in angle brackets.

    Where spans overlap, the first one's mark stands for all of them.  Other
    columns and the order of columns stay as they are.
    """
    spans = kept(find(docs).where("size(spans) > 0").groupBy("doc_id", "text_key")
                 .agg(F.first("spans").alias("found_spans")))
    text = F.col("text")
    ordered = F.array_sort(F.transform("found_spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        added = F.concat(done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"]),
                         F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(fresh, added).otherwise(done["text"]).alias("text"))

    masked = F.aggregate(ordered, start, step, lambda done: F.concat(
        done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    keyed = docs.withColumn("text_key", F.xxhash64(F.coalesce(text, F.lit(""))))
    return (keyed.join(if_small(spans), ["doc_id", "text_key"], "left")
            .withColumn("text", F.when(F.col("found_spans").isNull(), text).otherwise(masked)).select(docs.columns))

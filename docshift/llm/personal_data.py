"""Personal data in texts: strict formats, and boosted trees that judge looser candidates.

Certain findings are e-mail addresses, IP addresses, payment cards and phone numbers whose whole match passes its check.
That misses numbers that run into each other ("+1 (555) 010-0000 10.0.0.1" reads as one overlong phone number) and other
spellings. High-recall generators therefore propose further, possibly overlapping spans. Gradient-boosted trees score
them by format (digits, checksum, separators, length) and context (cue words and letters around them), and those above
their kind's threshold are added.

No hand-made labels are needed. A candidate that is itself a certain finding is a positive example; one that no strict match
touches, or whose own check failed, is a negative one; candidates inside a longer failed match are left to the trees.

Spellings that no strict format can express, such as "jo (at) example (dot) org" and "(555) 010-0000", are free forms. Their
positive examples are valid strict matches rewritten into these spellings in their own surroundings, and candidates after a cue
word. Negative ones are numbers after words such as "invoice no.", parts of other findings, and "(at)" before the end of a
sentence; these are never reported.

The trees learn from a bounded sample with a share for every form and label. A form's threshold is the lowest score at which the
wanted precision holds among all its held-out examples. A form with too few of them, or without such a score, is judged by
its own check instead (checksum and number of digits), so small tables and rare forms get their findings too.

Everything runs on built-in functions and Spark's own trees. Texts are read once and never move.

Defined results: a null text has no findings; repeated rows and rows without an id each get their own result.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.llm.common import keep_table, read_table
from docshift.llm.spans import SPANS, count_of, listed, located, masked, matches, no_spans, ordered

# Possessive quantifiers and look-behinds only keep long runs from being tried again at each character; what matches is
# the plain pattern: name@host.tld, four numbers, digits with single separators, and + with digits and separators.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "loose_email": r"(?<![\w.%+-])[\w.%+-]{1,64}\x20?[\[(](?:at|AT)[\])]\x20?[\w-]++(?:\x20?(?:\.|[\[(](?:dot|DOT)[\])])\x20?[\w-]++)++",
    "loose_card": r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){3}(?![0-9])",
    "loose_phone": r"(?<![0-9+(])(?:\+[0-9]{1,3}[\x20.-]?)?\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
KIND_OF = {"loose_email": "email", "loose_card": "card", "loose_phone": "phone"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
CUES = r"(?i)phone|tel|call|mobil|fax|card|visa|amex|mail|contact|konto|tarjeta|carte"
#: Before a candidate of a free form: what makes it a positive example, and what makes a number a negative one.
OWN_CUE = r"(?i)\b(?:phone|tel|call|mobil|fax|e-?mail|contact)[^.!?]*$"
OTHER_NUMBER = r"(?i)\b(?:order|invoice|serial|item|part|ticket|isbn|account|case)\x20*(?:no\.?|nr\.?|number|id)?[\x20:#]*$"
SENTENCE_END = r"[^\x20]\.\x20"
#: Characters looked at on either side of a candidate.
CONTEXT = 24
FEATURES = ["length", "digits", "separators", "letters", "plus", "checksum", "cue", "letter_before", "letter_after"]
FEATURES += ["other_number", "sentence_end"]
EXAMPLES, PRECISION, FEWEST = 20_000, 0.95, 10
#: The share of the labelled candidates that the trees may learn from; the others are held out for the thresholds.
LEARNED = 0.7
MASK = "[personal]"


def passes_check(span: Column) -> Column:
    """Whether a strict match is valid."""
    value, kind = span["value"], span["kind"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    card = F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    return (
        F.when(kind == "card", card)
        .when(kind == "phone", F.length(digits).between(8, 15))
        .when(kind == "ip", value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .otherwise(True)
    )


def is_free(span: Column) -> Column:
    """Whether a loose candidate has a spelling that no strict format can express."""
    return (span["kind"] == "email") | ((span["kind"] == "phone") & ~span["value"].startswith("+"))


def respelled(span: Column) -> Column:
    """A valid strict e-mail address or phone number in a free form; which one depends on its position."""
    value, turn = span["value"], span["start"] % 3
    last_dots = r"\.(?=[^@]*$)"
    email = (
        F.when(turn == 0, F.regexp_replace(F.regexp_replace(value, last_dots, " (dot) "), "@", " (at) "))
        .when(turn == 1, F.regexp_replace(F.regexp_replace(value, last_dots, "[dot]"), "@", "[at]"))
        .otherwise(F.regexp_replace(value, "@", " (at) "))
    )
    national = F.regexp_extract(F.regexp_replace(value, "[^0-9]", ""), "([0-9]{10})$", 1)
    parts = "^(...)(...)(....)$"
    phone = (
        F.when(turn == 0, F.regexp_replace(national, parts, "($1) $2-$3"))
        .when(turn == 1, F.regexp_replace(national, parts, "$1-$2-$3"))
        .otherwise(F.regexp_replace(national, parts, "$1 $2 $3"))
    )
    spelling = F.when(span["kind"] == "email", email).otherwise(phone)
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"), spelling.alias("value"))


def described(text: Column, span: Column, strict: Column | None = None) -> Column:
    """A candidate with its features and its label: 1, 0, or null if only the trees can tell.

    Without ``strict`` it is a respelled match: a positive example that is not in the text and so never reported.
    """
    value = span["value"]
    before = F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT)))
    after = F.substring(text, span["end"] + 1, F.lit(CONTEXT))
    digits = F.regexp_replace(value, "[^0-9]", "")
    other_number = (span["kind"] == "phone") & before.rlike(OTHER_NUMBER)
    sentence_end = (span["kind"] == "email") & value.rlike(SENTENCE_END)
    shape = {
        "length": F.length(value),
        "separators": F.length(F.regexp_replace(value, r"[^\x20().-]", "")),
        "letters": F.length(F.regexp_replace(value, "[^A-Za-z]", "")),
        "checksum": F.call_function("luhn_check", digits),
    }
    # Respelling makes up the shape, so free forms are told apart by their surroundings only.
    features = {k: F.when(~is_free(span), v.cast("double")) for k, v in shape.items()} | {
        "digits": F.when(span["kind"] != "email", F.length(digits)),
        "plus": value.startswith("+"),
        "cue": before.rlike(CUES) | after.rlike(CUES),
        "letter_before": before.rlike(r"\w$"),
        "letter_after": after.rlike(r"^\w"),
        "other_number": other_number,
        "sentence_end": sentence_end,
    }
    label = F.lit(1.0) if strict is None else labelled_by(strict, span, before, other_number | sentence_end)
    return F.struct(
        span.alias("span"),
        *[F.coalesce(v.cast("double"), F.lit(0.0)).alias(k) for k, v in features.items()],
        label.alias("label"),
        F.lit(strict is None).alias("respelled"),
    )


def labelled_by(strict: Column, span: Column, before: Column, other: Column) -> Column:
    """The label that the strict matches give a candidate, or, for a free form, its surroundings."""

    def covers(s: Column) -> Column:
        return (s["start"] <= span["start"]) & (s["end"] >= span["end"])

    same = F.exists(strict, lambda s: passes_check(s) & (s["start"] == span["start"]) & (s["end"] == span["end"]))
    within = F.exists(strict, lambda s: covers(s) & (s["end"] - s["start"] > span["end"] - span["start"]))
    part = F.exists(strict, lambda s: covers(s) & passes_check(s))
    free = F.when(other | part, 0.0).when(before.rlike(OWN_CUE), 1.0)
    return F.when(is_free(span), free).when(same, 1.0).when(~within, 0.0)


def find_personal_data(docs: DataFrame, row: Column) -> DataFrame:
    """``row`` of every document, with its ``certain`` spans and all its ``spans``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    patterns = STRICT | LOOSE
    hits = docs.select(row.alias("row"), text.alias("text"), *[matches(text, p).alias(k) for k, p in patterns.items()])
    at = {k: located(F.col("text"), F.col(k), p, KIND_OF.get(k, k)) for k, p in patterns.items()}
    spans = hits.select(
        "row", "text", F.concat(*[at[k] for k in STRICT]).alias("strict"), F.concat(*[at[k] for k in LOOSE]).alias("loose")
    )
    rewritable = F.filter(
        "strict",
        lambda s: passes_check(s)
        & ((s["kind"] == "email") | ((s["kind"] == "phone") & (F.length(F.regexp_replace(s["value"], "[^0-9]", "")) > 10))),
    )
    candidates = F.concat(
        F.transform("loose", lambda s: described(F.col("text"), s, F.col("strict"))),
        F.transform(rewritable, lambda s: described(F.col("text"), respelled(s))),
    )
    found = keep_table(
        spans.select(
            F.monotonically_increasing_id().alias("row_id"),
            "row",
            F.filter("strict", passes_check).alias("certain"),
            F.when(F.size("loose") + F.size("strict") > 0, candidates).alias("candidates"),
        ),
        "personal-data",
    )
    chosen = chosen_candidates(found.where(F.col("candidates").isNotNull()).select("row_id", F.inline("candidates")))
    everything = F.concat("certain", F.coalesce("chosen", no_spans()))
    return found.join(chosen, "row_id", "left").select(
        "row",
        ordered(F.col("certain"), list(STRICT), by_kind=True).alias("certain"),
        ordered(everything, list(STRICT), by_kind=True).alias("spans"),
    )


def chosen_candidates(candidates: DataFrame) -> DataFrame:
    """Per ``row_id``, the candidate spans whose score reaches the threshold of their form, or that pass its own check."""
    span = F.col("span")
    candidates = candidates.withColumn("form", F.concat(F.when(is_free(span), "free ").otherwise(""), span["kind"]))
    candidates = keep_table(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(candidates), "candidates")
    draw = F.pmod(F.xxhash64("row_id", "span.start", "respelled"), F.lit(1_000_000)) / 1_000_000
    labelled = candidates.where(F.col("label").isNotNull()).withColumn("draw", draw)
    good = passes_check(span)
    counts = {(r[0], r[1]): r[2] for r in labelled.groupBy("form", "label").count().collect()}
    if any(min(counts.get((form, 0.0), 0), counts.get((form, 1.0), 0)) >= FEWEST for form, _ in counts):
        part = F.lit(0.0)
        for (form, label), n in counts.items():
            share = min(LEARNED, EXAMPLES / len(counts) / n)
            part = F.when((F.col("form") == form) & (F.col("label") == label), share).otherwise(part)
        model = GBTClassifier(maxIter=10, maxDepth=3, seed=1).fit(labelled.where(F.col("draw") < part))
        held_out = score_candidates(model, labelled.where(F.col("draw") >= LEARNED)).groupBy("form", "score")
        thresholds = precise_thresholds(held_out.agg(F.sum("label"), F.count("*")).collect())
        candidates = score_candidates(model, candidates)
        for form, limit in thresholds.items():
            good = F.when(F.col("form") == form, F.col("score") >= limit).otherwise(good)
    known_other = is_free(span) & F.coalesce(F.col("label") == 0, F.lit(False))
    candidates = candidates.where(good & ~F.col("respelled") & ~known_other)
    return keep_table(candidates.groupBy("row_id").agg(F.collect_set("span").alias("chosen")), "chosen-candidates")


def score_candidates(model: GBTClassificationModel, candidates: DataFrame) -> DataFrame:
    """With a ``score`` of three decimals, so that counts per score stay few on any amount of data."""
    return model.transform(candidates).withColumn("score", F.round(vector_to_array("probability")[1], 3))


def precise_thresholds(counts: list[tuple[str, float, float, int]], precision: float = PRECISION) -> dict[str, float]:
    """Per form, the lowest score from which on ``precision`` of the examples are positive.

    ``counts`` has the positive and all examples of each form and score. Forms with fewer than ``FEWEST`` positive or
    negative examples, and those that never reach the precision, are left out.
    """
    limits = {}
    for form in sorted({c[0] for c in counts}):
        ranked = sorted(((score, good, n) for kind, score, good, n in counts if kind == form), reverse=True)
        positives, examples = sum(c[1] for c in ranked), sum(c[2] for c in ranked)
        if min(positives, examples - positives) < FEWEST:
            continue
        good_so_far = so_far = 0
        for score, good, n in ranked:
            good_so_far, so_far = good_so_far + good, so_far + n
            if good_so_far >= precision * so_far:
                limits[form] = score
    return limits


def find_document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the certain spans, and the list of all spans."""
    found = find_personal_data(read_table(spark, sf_dir, "documents"), F.struct("doc_id"))
    return found.select(
        "row.doc_id",
        *[count_of(F.col("certain"), kind).alias(f"n_{kind}") for kind in STRICT],
        F.sha2(listed(F.col("certain")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, personal data in ``text`` replaced by a mask."""
    found = find_personal_data(docs, F.struct("*")).withColumn("masked", masked(F.col("row.text"), F.col("spans"), MASK))
    return found.select(*[F.col("masked" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns])

"""Finding credentials in texts, with a random forest that removes false findings.

Candidates are unbroken runs of letters, digits and key signs that are long enough.
The forest judges each by its length, its changes between kinds of characters, how much of it
ordinary words cover, where it lies and the words before it. It is trained on findings that people,
or a rule they trust, have labelled. Everything runs in DataFrame functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A value may follow "=" directly; equals signs at its own end belong to it only if no other value follows.
CANDIDATE = r"(?<![\w+/-])[\w+/-]{12,}+(?:={1,2}(?![\w+/=-]|[\"'][\w+/-]))?"
BEFORE = 48  # characters before a candidate that count as its neighbourhood

# Words of ordinary names and sentences; a candidate made of them is rarely a secret.
WORDS = ("about admin after all and are backup build cache class client config count data date default demo "
         "example file for form from group head home image index info item last level line list local log main "
         "name new note number page part path port post program project release report sample server session "
         "set site size source start state string system table task temp test text the this time title total "
         "type update user value version view web with word work").split()
NAMES = r"(?i)(?:passw(?:or)?d|pwd|secret|token|api.?key|access.?key|private.?key|credential|auth)"
FEATURES = ("length", "changes", "digits", "upper", "covered", "named", "assigned", "quoted", "in_tests", "words_before")


def share(part: Column, whole: Column) -> Column:
    return F.length(part) / F.greatest(F.length(whole), F.lit(1))


def features(value: Column, before: Column, path: Column) -> list[Column]:
    """What the forest looks at, as numbers; nulls count as empty."""
    value, before, path = (F.coalesce(c, F.lit("")) for c in (value, before, path))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A")
    rest = F.regexp_replace(F.lower(value), "|".join(sorted(WORDS, key=len, reverse=True)), "")
    columns = (F.length(value), share(kinds, value), share(F.regexp_replace(value, "[^0-9]", ""), value),
               share(F.regexp_replace(value, "[^A-Z]", ""), value), 1 - share(rest, value),
               before.rlike(NAMES + r"\W*$"), before.rlike(r"[=:]\s*[\"']?$"), before.rlike(r"[\"']$"),
               path.rlike("(?i)test|example|sample|doc"), F.size(F.split(F.trim(before), r"\s+")))
    return [c.cast("double").alias(name) for c, name in zip(columns, FEATURES)]


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, path, before, value`` for every candidate of every text.

    ``path`` is the document's ``source`` where it has one. Null texts have no candidates.
    """
    path = F.col("source").cast("string") if "source" in docs.columns else F.lit("")
    # Texts split at their candidates give what stands between them. A name can be a candidate too, so
    # what stands before a value reaches back over the candidate before it.
    before = F.concat(F.when(F.col("i") > 0, F.right(F.get("found", F.col("i") - 1), F.lit(BEFORE))).otherwise(""), "gap")
    gap = F.posexplode(F.slice(F.split("text", CANDIDATE, -1), F.lit(1), F.size("found")))
    return (docs.select("doc_id", path.alias("path"), "text", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"))
            .where("size(found) > 0").select("doc_id", "path", "found", gap.alias("i", "gap"))
            .select("doc_id", "path", F.right(before, F.lit(BEFORE)).alias("before"), F.get("found", "i").alias("value")))


def train(findings: DataFrame, trees: int = 20, depth: int = 5, max_findings: int = 50_000) -> RandomForestClassificationModel:
    """Fit the forest to labelled findings: ``path, before, value`` and ``secret`` (1 or 0).

    At most ``max_findings`` rows are used, drawn by a hash; rows without a value or label are ignored.
    """
    rows = (findings.where("value IS NOT NULL AND secret IS NOT NULL")
            .orderBy(F.xxhash64("value", "before"), "value", "before").limit(max_findings)
            .select(F.col("secret").cast("double").alias("label"), *features(F.col("value"), F.col("before"), F.col("path"))))
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(table)


def scan(docs: DataFrame, model: RandomForestClassificationModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id, path, before, value, score`` of the candidates that the forest takes for secrets.

    Repeated rows give repeated findings, and rows without an id keep their null. An empty table, or
    one without candidates, gives no rows.
    """
    rows = candidates(docs)
    rows = rows.select("*", *features(F.col("value"), F.col("before"), F.col("path")))
    scored = model.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows))
    return (scored.withColumn("score", vector_to_array("probability")[1]).where(F.col("score") >= threshold)
            .select("doc_id", "path", "before", "value", "score"))

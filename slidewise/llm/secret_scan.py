"""Secrets in texts: long strings and values assigned to telling names are candidates, and a random forest removes the false positives.

Everything runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.llm.common import stored
from slidewise.llm.spans import match_spans

CONTEXT_CHARS = 24
SECRET_WORDS = r"(pass(word|wd|phrase)?|pwd|secret|token|credential|auth|api.?key|private.?key)"
ASSIGNED = SECRET_WORDS + r"s?([_.-]\w{1,16})?[\"']?\s{0,4}[=:]\s{0,4}"
# What follows such a name: all between quotes, or else up to white space, a quote or closing punctuation. The short
# look back comes first, so that the names are only searched after an equals sign or a colon.
_VALUE = r"""(?<=[=:]\s{0,4}%s)(?<=(?i:%s)%s)%s"""
CANDIDATE = "|".join([
    *(_VALUE % (quote, ASSIGNED, quote, value) for quote, value in (
        ('"', r'[^"\n]++(?=")'), ("'", r"[^'\n]++(?=')"), ("[\"']?", r"[^\s\"'](?:[^\s\"']*[^\s\"'.,;:)\]}])?"))),
    r"(?<=://[^\s/:@]{0,64}:)[^\s/:@]++(?=@)",  # the password of an address
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"])
# Prefixes and lengths of widely used access keys.
KNOWN_FORMATS = r"^((AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9-]{20,}|xox[abprs]-[A-Za-z0-9-]{10,})$"
TEST_PATHS = r"(test|example|sample|fixture|mock|doc)"
REDACTED = "[SECRET]"
# Names of strings that look random and are public.
PUBLIC_WORDS = r"(sha-?\d|md5|checksum|digest|hash|commit|revision|uuid|guid|etag|integrity|trace|request|build|version)"


@dataclass
class SecretScanner:
    """A fitted forest and the words it knows."""

    forest: RandomForestClassificationModel
    words: list[str]


def candidates(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, path, start, end, value, before, after``: every run of 16 or more key characters
    and every value assigned to a name such as ``password``, whatever its length and signs.

    ``path`` is the column of that name, else ``source``, else empty.
    """
    text = F.coalesce(documents["text"].cast("string"), F.lit(""))
    path = next((documents[name].cast("string") for name in ("path", "source") if name in documents.columns), F.lit(""))
    rows = documents.select(documents["doc_id"].cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                            F.coalesce(path, F.lit("")).alias("path"), text.alias("text"))

    def around(span: Column) -> Column:
        first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), span["value"].alias("value"),
            F.substring("text", (first + 1).cast("int"), (span["start"] - first).cast("int")).alias("before"),
            F.substring("text", (span["end"] + 1).cast("int"), F.lit(CONTEXT_CHARS)).alias("after"))

    found = F.transform(match_spans(F.col("text"), CANDIDATE), around)
    return rows.where(F.col("text").rlike(CANDIDATE)).select("doc_id", "text_hash", "path", F.explode_outer(found).alias("found")).select(
        "doc_id", "text_hash", "path", "found.*")


def common_words(documents: DataFrame, size: int = 300) -> list[str]:
    """The ``size`` most frequent lower-case words of three to eight letters over all texts."""
    words = F.explode(F.regexp_extract_all("text", F.lit(r"\b[a-z]{3,8}\b"), F.lit(0)))
    counts = documents.select(words.alias("word")).groupBy("word").count()
    return [row["word"] for row in counts.orderBy(F.desc("count"), "word").limit(size).collect()]


def with_features(found: DataFrame, words: list[str]) -> DataFrame:
    """Adds ``features``: length, character transitions, letters covered by common words, path and neighbouring words."""
    value, length = F.col("value"), F.length("value")

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    longest_first = "|".join(sorted(words, key=lambda word: (-len(word), word))) or "(?!)"
    columns = {
        "length": length.cast("double"),
        "changes": F.size(F.regexp_extract_all(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"), F.lit(0))) / length,
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(36)),
        "covered": 1 - F.length(F.regexp_replace(F.lower(value), longest_first, "")) / length,
        "named": F.lower("before").rlike(SECRET_WORDS).cast("double"),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double"),
        "quoted": F.col("after").rlike(r"^[\"']").cast("double"),
        "set": F.col("before").rlike(r"=$|[=:]\s*[\"']$").cast("double"),
        "address": F.col("before").rlike(r"://[^\s/:@]*:$").cast("double"),
        "public": F.lower("before").rlike(PUBLIC_WORDS).cast("double"),
        "hexadecimal": value.rlike("^[0-9a-fA-F-]+$").cast("double"),
        "parts": F.size(F.split(value, "[/_-]")) / length,
        "tried": F.lower("path").rlike(TEST_PATHS).cast("double"),
    }
    return VectorAssembler(inputCols=[f"_{name}" for name in columns], outputCol="features").transform(
        found.withColumns({f"_{name}": column for name, column in columns.items()})
    ).drop(*[f"_{name}" for name in columns])


def label_by_format(found: DataFrame) -> DataFrame:
    """Findings labelled 1 if they have a known key format or are assigned to a name such as ``password``, else 0.

    Assigned values of letters only, and passwords in addresses, stay unlabelled (null): their format says nothing.
    """
    # Short values also need a letter beside the digit: "token: 4096" is a number.
    strong = F.col("value").rlike("[0-9]") & ((F.length("value") >= 16) | F.col("value").rlike(r"^(?=.*\p{L}).{6,}"))
    assigned = F.lower("before").rlike(ASSIGNED + r"[\"']?$")
    unknown = (assigned & F.col("value").rlike(r"^\p{L}{6,}$")) | F.col("before").rlike(r"://[^\s/:@]*:$")
    return found.withColumn("label", F.when(F.col("value").rlike(KNOWN_FORMATS) | (assigned & strong), 1.0).when(~unknown, 0.0))


def made_up_findings(spark: SparkSession, size: int = 6000, first: int = 0) -> DataFrame:
    """Labelled examples of invented secrets and of harmless strings like checksums, so that a forest always knows both.

    Other values of ``first`` give other examples.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    letters = F.translate(digest, "0123456789", "ghjkmoprst")
    mixed = F.translate(F.base64(F.unhex(digest)), "+/=", "xyz")
    words = F.translate(digest, "0123456789bcdf", "aeioutnsrhlmea")

    def part(of: Column, at: int, length: int) -> Column:
        return F.substring(of, at, length)

    def dashed(of: Column, *lengths: int) -> Column:
        return F.concat_ws("-", *[part(of, 1 + sum(lengths[:i]), n) for i, n in enumerate(lengths)])

    key = F.translate(F.upper(part(digest, 1, 16)), "0123456789", "GHJKLMNPQR")
    path = F.concat(F.lit("docs/"), part(words, 1, 6), F.lit("/2024-0"), F.col("id") % 9 + 1, F.lit("-01-"), dashed(words, 7, 5, 6))
    secrets = [("api_token = \"", part(digest, 1, 40), "\""), ("password=", part(digest, 1, 20), " "),
               ("secret_key: ", part(mixed, 1, 40), " "), ("key ", F.concat(F.lit("AKIA"), key), " "),
               ("use ", F.concat(F.lit("ghp_"), part(mixed, 1, 36)), " "),
               ("password = \"", F.concat(part(digest, 1, 5), F.lit("&7"), F.upper(part(digest, 6, 4))), "\""),
               ("pwd: ", F.concat(part(digest, 1, 6), F.lit("4!"), part(digest, 7, 3)), " "),
               ("password = \"", part(letters, 1, 12), "\""), ("db_password=", part(words, 1, 11), " "),
               ("postgres://admin:", part(letters, 1, 10), "@db"), ("https://user:", part(mixed, 1, 12), "@host"),
               ("amqp://worker:", part(words, 1, 9), "@queue")]
    harmless = [("card ", F.translate(part(digest, 1, 16), "abcdef", "123456"), " "), ("see ", part(words, 1, 18), " "),
                ("password: ", part(words, 1, 8), " "), ("token = ", F.translate(part(digest, 1, 4), "abcdef", "123456"), " "),
                ("sha256: ", digest, " "), ("checksum = \"", digest, "\""), ("the file ", digest, " "), ("md5=", part(digest, 1, 32), " "),
                ("commit ", part(digest, 1, 40), " "), ("fixed in ", part(digest, 1, 40), "."),
                ("id: ", dashed(digest, 8, 4, 4, 4, 12), " "), ("uuid=\"", dashed(digest, 8, 4, 4, 4, 12), "\""),
                ("request ", dashed(digest, 8, 4, 4, 4, 12), " "), ("see ", path, ".md"), ("path = \"", path, "\""),
                ("open ", F.concat(F.lit("/usr/lib/"), F.translate(dashed(words, 6, 5, 7), "-", "/")), " ")]
    kinds = [(*kind, 1.0) for kind in secrets] + [(*kind, 0.0) for kind in harmless]
    example = F.array(*[F.struct(F.lit("").alias("path"), value.alias("value"), F.lit(before).alias("before"),
                                 F.lit(after).alias("after"), F.lit(label).alias("label"))
                        for before, value, after, label in kinds])
    return spark.range(first, first + size).select(F.get(example, (F.col("id") % len(kinds)).cast("int")).alias("made")).select("made.*")


def train_scanner(documents: DataFrame, findings: DataFrame | None = None, sample: int = 20_000) -> SecretScanner:
    """Fits the forest on labelled findings.

    ``findings`` has the columns of ``candidates`` and, where reviewed,
    ``label`` (1 for a secret). Without labels they are labelled by format, and
    the forest carries that over to strings of like make elsewhere; without
    ``findings`` the documents' own candidates are taken. At most ``sample``
    findings of each label are used, those with the smallest hashes. The word
    list comes from all documents.
    """
    labelled = candidates(documents) if findings is None else findings
    if "label" not in labelled.columns:
        labelled = label_by_format(labelled)
    labelled = stored(labelled.select("path", "value", "before", "after", F.col("label").cast("double").alias("label")),
                      "labelled_findings")
    order = F.xxhash64("value", "before"), "value", "before", "after", "path"
    chosen = made_up_findings(documents.sparkSession)
    for label in (0, 1):
        chosen = chosen.unionByName(labelled.where(F.col("label") == label).orderBy(*order).limit(sample))
    words = common_words(documents)
    rows = stored(with_features(chosen, words).select("features", "label"), "training_findings")
    forest = RandomForestClassifier(numTrees=40, maxDepth=9, seed=7, featureSubsetStrategy="sqrt")
    return SecretScanner(forest.fit(rows), words)


def score_findings(found: DataFrame, scanner: SecretScanner) -> DataFrame:
    """``found`` with the forest's ``score`` from 0 to 1: how likely each candidate is a secret."""
    scored = scanner.forest.transform(with_features(found, scanner.words))
    return scored.select(*found.columns, vector_to_array("probability")[1].alias("score"))


def find_secrets(documents: DataFrame, scanner: SecretScanner | None = None, least: float = 0.5) -> DataFrame:
    """``doc_id, text_hash, start, end, value, score``: candidates that the forest takes for secrets.

    Positions are code points, the end exclusive. Null and empty texts hold
    none; repeated rows repeat their findings, and a null doc_id stays null.
    Without a scanner one is trained on the same candidates, which are then
    searched for only once.
    """
    found = candidates(documents)
    if scanner is None:
        found = stored(found, "secret_candidates")
        scanner = train_scanner(documents, found)
    return score_findings(found, scanner).select("doc_id", "text_hash", "start", "end", "value", "score").where(
        F.col("score") >= least)


def redact(documents: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``[SECRET]``; other columns and rows stay as they were.

    A column ``n_chars`` follows the new text where it changed. The scanner is that of ``find_secrets``.
    """
    spans = (find_secrets(documents, scanner).select(F.col("text_hash").alias("_found_in"), "start", "end").distinct()
             .groupBy("_found_in").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_secrets")))
    text = F.col("text")

    def add(state: Column, span: Column) -> Column:
        between = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.struct(F.concat(state["done"], between, F.lit(REDACTED)).alias("done"), span["end"].alias("at"))

    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    clean = F.aggregate("_secrets", start, add, lambda state: F.concat(
        state["done"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text))))
    joined = documents.withColumn("_hash", F.xxhash64(F.coalesce(text, F.lit("")))).join(
        spans, F.col("_hash") == F.col("_found_in"), "left")
    changed = F.col("_secrets").isNotNull()
    out = joined.withColumn("text", F.when(changed, clean).otherwise(text))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(changed, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return out.select(documents.columns)

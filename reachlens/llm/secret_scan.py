"""Secret detection: a broad pattern proposes, a random forest removes the false positives.

Private key blocks, values assigned to a credential word and any long run of
key-like characters with a digit are candidates.  Most runs are harmless (card and order numbers, checksums, paths, long identifiers), so a
random forest judges each by its length, its character transitions, how much of
it dictionary words cover, whether it is part of a path, and the words around it.
The forest is trained from labelled findings; where a corpus has none, findings
whose surroundings leave no doubt are labelled by rule.  Everything runs as
Spark expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.common import free_name, read, stored

KEY_CHARACTERS = "A-Za-z0-9+/_-"
LONG_RUN = rf"(?<![{KEY_CHARACTERS}])(?=[A-Za-z+/_-]*[0-9])[{KEY_CHARACTERS}]{{16,}}={{0,2}}"
#: Words near a credential.
CREDENTIAL_WORDS = (
    r"(?i:token(?!i[sz])|secret(?!ar)|passw(?:or)?d|pwd|api.?key|access.?key|private.?key|credential|auth(?!or))"
)
#: A whole private key, or the lines that are left of one that was cut off.
KEY_NAME = r"[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# possessive throughout: Java's regex engine recurses over groups that it may have to repeat less often
KEY_BLOCK = (
    rf"-----BEGIN {KEY_NAME}(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END {KEY_NAME}|(?:(?:\s|\\[nr])++[A-Za-z0-9+/=]{{40,}}+)*+)"
)
#: What follows a credential word and a colon or equals sign, up to the closing quote or white space.
ASSIGNED = (
    rf"(?<=[:=]\s{{0,2}}[\"']?)(?<={CREDENTIAL_WORDS}\w{{0,20}}[\"']?\s{{0,2}}[:=]\s{{0,2}}[\"']?)"
    r"(?:(?<=\")[^\"\r\n]+(?=\")|(?<=')[^'\r\n]+(?=')|(?!\w?[a-z]+[.,;]?[ \t]+[A-Za-z])[^\s\"'=]\S*(?<![.,;\"')\]}]))"
)
#: Signed web tokens: header, claims and signature.
WEB_TOKEN = r"\beyJ[\w-]{10,}+\.[\w-]{10,}+\.[\w-]*+"
#: The password in an address, as in scheme://user:password@host.
URL_PASSWORD = r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s:/@]++(?=@)"  # looks for the colon first, as that is quick
CANDIDATE = f"{KEY_BLOCK}|{WEB_TOKEN}|{URL_PASSWORD}|{ASSIGNED}|{LONG_RUN}"
#: Formats that providers give to their keys and to nothing else.
PROVIDER_KEYS = r"^(?:-----BEGIN |(?:AKIA|ASIA)[A-Z0-9]{16}$|eyJ[\w-]+\.[\w-]+\.|gh[opsur]_|github_pat_|glpat-|xox[abpr]-|AIza|sk_live_|sk-)"
CONTEXT = 40
#: Labelled findings used for training, at most; larger tables are sampled.
TRAINING_ROWS = 50_000
THRESHOLD = 0.5
MASK = "[secret]"

#: Words near other long values.
HARMLESS_WORDS = r"(?i)(?:sha\d*|md5|commit|checksum|digest|etag|uuid|guid|isbn|order|invoice|phone|card|version)"
#: Words that make up identifiers and paths but not keys.
DICTIONARY = (
    "(?i)(?:access|account|address|article|build|class|client|code|config|content|data|default|document|"
    "example|file|first|function|group|header|image|index|item|library|list|local|login|main|message|model|"
    "module|name|number|object|option|order|page|parameter|path|product|project|public|query|release|report|"
    "request|result|return|server|service|session|source|static|string|system|table|test|text|type|update|"
    "user|value|version|window)"
)

FEATURES = ("length", "transitions", "digits", "distinct", "dictionary", "path", "credential_words", "harmless_words")


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of every text: doc_id, value, start (characters) and the text before and after it."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", text.alias("text"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("values"))
    # the lengths of the pieces between the candidates give the positions
    gaps = F.transform(F.split("text", CANDIDATE, -1), F.length)
    placed = found.filter(F.size("values") > 0).withColumn("gaps", gaps).withColumn(
        "starts",
        F.aggregate(
            F.zip_with("values", F.slice("gaps", 1, F.size("values")), lambda v, gap: F.struct(gap.alias("gap"), F.length(v).alias("size"))),
            F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts")),
            lambda state, part: F.struct(
                (state["end"] + part["gap"] + part["size"]).alias("end"),
                F.array_append(state["starts"], state["end"] + part["gap"]).alias("starts"),
            ),
            lambda state: state["starts"],
        ),
    )

    def finding(value: Column, start: Column) -> Column:
        first = F.greatest(start - CONTEXT, F.lit(0))
        return F.struct(
            value.alias("value"), start.alias("start"),
            F.substr("text", first + 1, start - first).alias("before"),
            F.substr("text", start + F.length(value) + 1, F.lit(CONTEXT)).alias("after"),
        )

    return placed.select("doc_id", F.explode(F.zip_with("values", "starts", finding)).alias("found")).select("doc_id", "found.*")


def with_features(findings: DataFrame) -> DataFrame:
    """``findings`` (value, before, after) with the numbers the forest judges by."""
    value, length = F.col("value"), F.length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    transitions = r"(?:[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[+/_-](?=[^+/_-]))"
    return findings.withColumns(
        {
            "length": length.cast("double"),
            "transitions": share(transitions),
            "digits": share("[0-9]"),
            "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(64)),
            "dictionary": 1 - F.length(F.regexp_replace(value, DICTIONARY, "")) / length,
            "path": (F.regexp_count(value, F.lit("/")) + F.col("before").rlike(r"(?:://\S*|[./~\\])$").cast("int")).cast("double"),
            "credential_words": F.regexp_count("before", F.lit(CREDENTIAL_WORDS)).cast("double"),
            "harmless_words": F.regexp_count(F.concat("before", F.lit(" "), "after"), F.lit(HARMLESS_WORDS)).cast("double"),
        }
    )


def certain() -> Column:
    """Whether a finding has a provider's key format or is the password of an address."""
    password = F.col("before").rlike(r"://[^\s:/@]*:$") & F.startswith("after", F.lit("@"))
    return F.col("value").rlike(PROVIDER_KEYS) | password


def labelled_by_rule(findings: DataFrame) -> DataFrame:
    """The findings whose surroundings leave no doubt, with their label (1: secret)."""
    assigned = F.col("before").rlike(CREDENTIAL_WORDS + r"\w*[\"']?\s*[:=]\s*[\"']?$")
    # a plain word may be prose, as in "password: none"
    mixed = F.col("value").rlike("[A-Za-z]") & F.col("value").rlike("[^A-Za-z]")
    harmless = ~F.col("before").rlike(CREDENTIAL_WORDS)
    label = F.when(certain() | (assigned & mixed), 1.0).when(harmless, 0.0)
    return findings.withColumn("label", label).filter("label is not null")


def train(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> PipelineModel | None:
    """A forest from labelled findings with features; None unless both labels occur."""
    counts = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if set(counts) != {0.0, 1.0}:
        return None
    # each label gives up to half of the rows, and both weigh the same
    fractions = {label: min(1.0, max_rows / 2 / n) for label, n in counts.items()}
    weights = F.when(F.col("label") == 1, 1 / (counts[1.0] * fractions[1.0])).otherwise(1 / (counts[0.0] * fractions[0.0]))
    sample = labelled.sampleBy("label", fractions, seed=7).withColumn("weight", weights * max_rows)
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=25, maxDepth=6, weightCol="weight", seed=7)
    return PipelineModel([features, forest.fit(features.transform(sample))])


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """Every candidate in ``docs`` with its score: doc_id, start, length, value, score, secret.

    ``labelled`` holds past findings (value, before, after, label); without it,
    or where it has one label only, findings are labelled by rule.  If even then
    one label is missing, the score is that of the rule: 1 beside a credential
    word, else 0.  NULL and empty texts have no candidates; repeated rows are
    reported each; other columns are not read.
    """
    found = stored(with_features(candidates(docs)), "secret-candidates")
    model = train(with_features(labelled)) if labelled is not None else None
    model = model or train(labelled_by_rule(found))
    if model:
        scored = model.transform(found).withColumn("score", vector_to_array("probability")[1])
    else:
        scored = found.withColumn("score", (F.col("credential_words") > 0).cast("double"))
    # what only credentials look like needs no judgement
    score = F.when(certain(), 1.0).otherwise(F.col("score"))
    return scored.select(
        "doc_id", "start", F.col("length").cast("int").alias("length"), "value", score.alias("score"),
        (score >= threshold).alias("secret"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in the text replaced by a mask; n_chars follows where it exists.

    Values that can only be keys are masked wherever they stand in the text.
    """
    key, id_name, values = free_name(docs, "key"), free_name(docs, "id"), free_name(docs, "secrets")
    # places are those of one text, so rows are known by id and content
    keyed = docs.withColumn(key, F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")))
    secrets = scan_secrets(keyed.select(F.col(key).alias("doc_id"), "text")).filter("secret")
    secrets = secrets.groupBy(F.col("doc_id").alias(id_name)).agg(
        F.collect_set(F.struct("start", "length", "value")).alias(values)
    )
    joined = keyed.join(secrets, F.col(key) == F.col(id_name), "left")
    # from the last to the first, so that places stay right
    last_first = F.sort_array(values, asc=False)
    placed = F.aggregate(
        last_first, F.col("text"), lambda text, s: F.overlay(text, F.lit(MASK), s["start"] + 1, s["length"])
    )
    keys = F.filter(F.transform(values, lambda s: s["value"]), lambda value: value.rlike(f"^{LONG_RUN}$"))
    # longer values first: one may be part of another
    longest = F.array_sort(keys, lambda a, b: F.length(b) - F.length(a))
    masked = F.aggregate(longest, placed, lambda text, value: F.replace(text, value, F.lit(MASK)))
    found = F.col(values).isNotNull()
    changed = joined.withColumn("text", F.when(found, masked).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(found, length).otherwise(F.col("n_chars")))
    return changed.select(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate secret in the documents with its score; values are shown by their first characters."""
    found = scan_secrets(read(spark, data_dir, "documents"))
    return found.withColumn("value", F.concat(F.left("value", F.lit(4)), F.lit("...")))

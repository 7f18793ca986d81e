"""Credentials in texts: candidates by their form, false alarms removed by a random forest.

A candidate is any value assigned to a credential's name, the password in a URL, or
a long run of key characters with a digit in it.  The forest judges its length, its
changes between letters, digits and cases, how far the document's own words cover
it, whether it is part of a path, and the words next to it.

It learns from findings whose form settles what they are: a provider's prefix, a
value assigned to a credential's name or a URL's password on one hand; card and order
numbers, UUIDs, checksums, paths and placeholders on the other.  A secret that is
certain by its form stays one whatever the forest says.  Everything runs as Spark
expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import stored

_KEY = "[A-Za-z0-9+/_-]"
CREDENTIAL_NAME = r"(?i:passw(?:or)?d|passphrase|pwd|secret(?:[_-]?key)?|token|api[_-]?key|access[_-]?key|private[_-]?key|auth|credentials?)"
_ASSIGN = r"[\"']?+\s*+(?:=>|:=|={1,3}+|:(?!:))\s*+"
#: Signs that end a value without quotes, unless it goes on right after them and no further ``name=`` begins there.
_STOP = r"\s\"'`<>,;&)}\]"
_VALUE = rf"(?:[^{_STOP}.]++|[\"'`](?=\w)|[.,;&)}}\]]++(?=[^{_STOP}.])(?!(?<!\.)[\w.-]++=))++"
_QUOTED = r"\"(?:[^\"\\\r\n]++|\\.)++(?=\")|'(?:[^'\\\r\n]++|\\.)++(?=')"
#: What stands before a password in ``scheme://user:password@host``.
_USER = r"://[^\s/:@\"'<>]*+:"
_RUN = rf"(?<!{_KEY})(?=[A-Za-z+/_-]*+[0-9])(?={_KEY}{{16}})(?!{_KEY}*{CREDENTIAL_NAME}{_ASSIGN}[\"']?[^\s\"',;)}}\]]){_KEY}++"
#: A candidate together with the name or user that it belongs to.
CANDIDATE = rf"(?=[pstacPSTAC]){CREDENTIAL_NAME}{_ASSIGN}(?:{_QUOTED}|[\"']?+{_VALUE})|{_USER}[^\s/\"'<>]+(?=@)|{_RUN}"
_LEAD = rf"^(?:{CREDENTIAL_NAME}{_ASSIGN}[\"']?+|{_USER})"
#: Characters looked at on either side of a candidate.
NEAR = 40
#: Findings of each kind that the forest learns from.
LABELLED = 20_000

PROVIDER_PREFIX = r"^(AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abprs]-|sk_live_|rk_live_|sk-|SG|eyJ)"
ASSIGNED = CREDENTIAL_NAME + _ASSIGN + r"[\"']?$"
#: Values that stand for a credential but are none.
PLACEHOLDER = r"^(?i:null|none|nil|undefined|true|false|n/a|\*+|x{3,}|\.{3,}|\$\{.*|\$\(.*|\{\{.*|%\(\w+\)?s?|%s|\[\w+\]?)$"
#: Assigned values that may be code, such as calls and attributes, or names of credentials themselves.
REFERENCE = rf"^[A-Za-z_][\w.]*[(\[]|^[A-Za-z_]++(?:\.[A-Za-z_]++)++$|^[A-Za-z_]*{CREDENTIAL_NAME}[A-Za-z_]*$"
HARMLESS_NAME = r"(?i)(commit|revision|checksum|md5|sha-?\d*|digest|uuid|guid|etag|order|invoice|card|account|phone|isbn|doi)\W{0,4}$"
HARMLESS_FORM = r"^[0-9-]+$|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|^([A-Za-z0-9_-]*/){2}"

FEATURES = ("length", "changes", "digits", "capitals", "variety", "covered", "path", "named", "assigned", "quoted", "harmless")


def _split(text: str) -> tuple[Column, Column]:
    """The parts of ``text`` around its candidates, and the candidates."""
    found = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    leads = F.transform(found, lambda c: F.regexp_extract(c, _LEAD, 0))
    between = F.zip_with(F.split(text, CANDIDATE, -1), leads, lambda part, lead: F.concat(part, F.coalesce(lead, F.lit(""))))
    return between, F.transform(found, lambda c: F.regexp_replace(c, _LEAD, ""))


def _share(pattern: str) -> Column:
    return F.regexp_count("candidate", F.lit(pattern)) / F.length("candidate")


def find_candidates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every candidate with its surroundings and features.

    Returns ``id``, ``version`` (hash of the text, as rows may share an id), ``place``
    (number of the candidate in its text, from 0), ``candidate``, ``before``, ``after``
    and the ``FEATURES``.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    texts = texts.where(F.col("text").rlike(CANDIDATE))
    between, found = _split("text")
    texts = texts.withColumn("between", between).withColumn("found", found)
    words = F.lower(F.array_join("between", " "))
    item = F.transform("found", lambda c, i: F.struct(
        c.alias("candidate"),
        F.substring(F.get("between", i), -NEAR, NEAR).alias("before"),
        F.substring(F.get("between", i + 1), 1, NEAR).alias("after"),
        F.aggregate(
            F.filter(F.regexp_extract_all(F.lower(c), F.lit("[a-z]{3,}"), F.lit(0)), lambda w: F.contains(F.col("words"), w)),
            F.lit(0), lambda total, w: total + F.length(w),
        ).alias("known"),
    ))
    rows = texts.withColumn("words", words).select("id", "version", F.posexplode(item).alias("place", "item")).select("id", "version", "place", "item.*")
    as_number = lambda condition: condition.cast("double")
    return rows.select(
        "id", "version", "place", "candidate", "before", "after",
        F.length("candidate").cast("double").alias("length"),
        _share(r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])").alias("changes"),
        _share("[0-9]").alias("digits"),
        _share("[A-Z]").alias("capitals"),
        (F.size(F.array_distinct(F.split("candidate", ""))) / F.length("candidate")).alias("variety"),
        (F.col("known") / F.length("candidate")).alias("covered"),
        as_number(F.col("candidate").contains("/") | F.col("before").rlike(r"[/\\.@]$") | F.col("after").rlike(r"^[/\\@]|^\.\w")).alias("path"),
        as_number(F.col("before").rlike(CREDENTIAL_NAME)).alias("named"),
        as_number(F.col("before").rlike(r"[=:]\s*[\"']?$")).alias("assigned"),
        as_number(F.col("before").rlike(r"[\"']$") & F.col("after").rlike(r"^[\"']")).alias("quoted"),
        as_number(F.col("before").rlike(HARMLESS_NAME)).alias("harmless"),
    )


def label_by_form(findings: DataFrame) -> DataFrame:
    """Add ``label``: 1 for a certain secret, 0 for a certain false alarm, null for what form alone doesn't settle."""
    value, before = F.col("candidate"), F.col("before")
    given = before.rlike(ASSIGNED) | before.rlike(_USER + "$") & F.col("after").startswith("@")
    prose = before.rlike(r":\s+$") & value.rlike("^[A-Za-z][a-z'-]*$") & F.col("after").rlike(r"^[.,;]?[ \t]+\w") | value.rlike(r"\s")
    harmless = value.rlike(HARMLESS_FORM) | before.rlike(HARMLESS_NAME)
    return findings.withColumn(
        "label",
        F.when(given & value.rlike(PLACEHOLDER), 0.0)
        .when(value.rlike(PROVIDER_PREFIX) & (F.length(value) >= 16) | given & ~prose & ~value.rlike(REFERENCE), 1.0)
        .when(~given & harmless, 0.0),
    )


def train_forest(labelled: DataFrame, most: int = LABELLED) -> RandomForestClassificationModel | None:
    """Fit the forest on up to ``most`` findings of each ``label`` (1 or 0), chosen by hash; None if a kind is missing."""
    order = F.xxhash64("candidate", "before"), "candidate", "before"
    kinds = [labelled.where(F.col("label") == k).orderBy(*order).limit(most) for k in (1, 0)]
    sample = stored(kinds[0].union(kinds[1]).select("label", *FEATURES), "labelled-findings")
    if sample.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=7, featuresCol="features", labelCol="label")
    return forest.fit(_assembled(sample))


def _assembled(findings: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep").transform(findings)


def scan_secrets(documents: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Find candidates in every whole text and judge each.

    ``labelled`` holds findings with their ``label`` and ``FEATURES``; by default those
    of ``documents`` that ``label_by_form`` settles.  Returns a row per candidate:
    ``id_col``, ``version``, ``place``, ``candidate``, ``before``, ``after``,
    ``probability`` and ``secret``.  Without labelled findings of both kinds, form alone
    decides, and what it doesn't settle counts as a secret.  A certain secret has
    probability 1 in any case.  A null text has none.
    """
    findings = stored(label_by_form(find_candidates(documents, id_col, text_col)), "findings")
    forest = train_forest(findings if labelled is None else labelled)
    if forest is None:
        judged = findings.withColumn("probability", F.coalesce("label", F.lit(1.0)))
    else:
        judged = forest.transform(_assembled(findings)).drop("prediction", "rawPrediction")
        judged = judged.withColumn("probability", F.when(F.col("label") == 1, 1.0).when(F.col("candidate").rlike(PLACEHOLDER), 0.0).otherwise(vector_to_array("probability")[1]))
    judged = judged.withColumn("secret", F.col("probability") >= threshold)
    return judged.select(F.col("id").alias(id_col), "version", "place", "candidate", "before", "after", "probability", "secret")


def redact_secrets(documents: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``documents``, all rows and columns, with every secret replaced by ``mask``."""
    secrets = scan_secrets(documents, labelled, id_col, text_col).where("secret")
    secrets = secrets.select(F.col(id_col).alias("id"), "version", "place").distinct().groupBy("id", "version").agg(F.sort_array(F.collect_list("place")).alias("places"))
    rows = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("row_version", F.xxhash64("text"))
    rows = rows.join(secrets, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_version") == F.col("version")), "left")
    between, found = _split("text")
    kept = F.transform(found, lambda c, i: F.when(F.array_contains("places", i), mask).otherwise(c))
    clean = F.array_join(F.flatten(F.zip_with(between, kept, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    clean = F.when(F.col("places").isNull(), F.col("text")).otherwise(clean)
    return rows.select(*(clean.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in documents.columns))

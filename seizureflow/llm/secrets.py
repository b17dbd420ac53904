"""Secrets in documents: candidate strings by pattern, false positives removed by a random forest.

A candidate is a run of 12 or more key-like characters with a digit, any quoted or unbroken value
assigned to a secret's name, or a whole block of a private key. The forest judges it by its
length, its changes between kinds of characters, the part that dictionary words cover, whether it
stands in a path, and the words beside it. Everything runs as Spark expressions and Spark ML.

Every place of a candidate is judged by itself, by the words beside it there; redaction replaces a
value that is a secret at any of its places. Null and empty texts have no candidates. The forest learns from as many secrets as there are, up to a bound, and both kinds weigh
the same, however rare secrets are. A key in its issuer's format is a secret whatever the forest
says. If the labelled findings are all of one kind there is nothing to learn from, and every
candidate gets that kind's verdict (with no labelled findings at all: secret), unless its format or
an assignment says that it is a secret.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from seizureflow.llm.graph import stored

RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}"
#: A private key from its first to its last line.
KEY_BLOCK = (r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----")
#: Names of secrets, also with a further part (token_2, passwordHash), but not longer words (author, compass).
NAME = (r"(?:(?i:(?<!by)(?<!com)(?<!sur)pass(?:word|wd|phrase|code)?|pwd|secret|token|api[ _.-]?key|credential|auth|bearer|private[ _-]?key)"
        r"(?i:s?)(?:(?:[_-]|[0-9]|(?<=[a-z])[A-Z])[\w-]{0,24})?)")
#: What stands between a name and its value.
ASSIGNMENT = r"""[=:]{1,2}>?\s{0,8}\\?["'`]?"""
ASSIGNED = (rf"""(?<=[\s=:>"'`])(?=\S)(?<={ASSIGNMENT})(?<={NAME}\\?["'`]?\s{{0,8}}{ASSIGNMENT})"""
            r"""(?:(?<=\\")[^"\\\r\n]++(?=\\")|(?<=")(?:[^"\\\r\n]|\\.)++(?=")|(?<=')(?:[^'\\\r\n]|\\.)++(?=')|(?<=`)[^`\r\n]++(?=`)"""
            r"""|(?<=[\s=:>])(?![=:>])[^\s"'`]*[^\s"'`,;.)\]}\\])""")
CANDIDATE = f"{KEY_BLOCK}|{ASSIGNED}|{RUN}"
#: Characters of text before a candidate in which neighbouring words count.
CONTEXT = 64
#: Candidates whose places are worked out together.
GROUP = 128
#: Labelled findings of each kind used for training, at most; chosen by a hash of their value.
MAX_LABELLED = 20_000
#: Words that names and placeholders are made of.
DICTIONARY = ("access account admin api app auth build cache class client code config data default demo dev "
              "example file global host http id image index info item key lib local log main media message "
              "name node number object order package page path product project public release report sample "
              "schema secret server service session source static status system table test text token type "
              "update upload user value version video web world").split()
#: Words beside a candidate that speak for and against a secret.
SECRET_WORDS = "pass(word|wd|phrase)?|pwd|secret|token|api.?key|credential|auth|bearer|private.?key"
HARMLESS_WORDS = "commit|revision|sha-?\\d*|md5|checksum|digest|hash|uuid|guid|isbn|doi|order|invoice|phone|card|version"
#: Key formats that their issuers define: a cloud access key id, code host and chat tokens, private keys.
ISSUED = "^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[baprs]-[0-9A-Za-z-]{10,}|-----BEGIN [A-Z ]*PRIVATE KEY(?s:.*))$"
#: Values that stand for a secret: nothing, a mask, a variable; and, without quotes, a call.
PLACEHOLDER = r"^((?i:null|none|nil|true|false|undefined|str|string|x{3,})|\*+|\.{3}|<[^<>]*>|\$\{.*|\$[A-Z_]+|%[A-Z_]+%|\{\{.*)$"
CALL = r"^[A-Za-z_][\w.]*[(\[]"
#: Secrets that may be part of ordinary text; they are replaced only where they are assigned.
PLAIN = "^([A-Za-z ]+|.{1,5})$"


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per place of a candidate: doc_id, value, start (from 0) and before (the text before it)."""
    # the text is read as gaps and candidates by turns, which gives each place without searching for it
    gaps = F.split("text", F.lit(CANDIDATE), -1)
    zipped = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("value"))
    read = docs.select("doc_id", F.filter(zipped, lambda turn: turn["value"].isNotNull()).alias("turns")).where("size(turns) > 0")
    turns, nothing = F.col("turns"), F.expr("cast(array() as array<struct<value: string, start: int, before: string>>)")

    def length(some: Column) -> Column:
        return F.aggregate(some, F.lit(0), lambda total, turn: total + F.length(turn["gap"]) + F.length(turn["value"]))

    def step(state: Column, turn: Column) -> Column:
        start = state["end"] + F.length(turn["gap"])
        before = F.right(F.concat(state["tail"], turn["gap"]), F.lit(CONTEXT))
        place = F.struct(turn["value"].alias("value"), start.alias("start"), before.alias("before"))
        return F.struct((start + F.length(turn["value"])).alias("end"), F.right(F.concat(before, turn["value"]), F.lit(CONTEXT)).alias("tail"),
                        F.concat(state["found"], F.array(place)).alias("found"))

    def places(k: Column) -> Column:
        # the turns before a group give its first candidates their context; each has a character at least
        lead = F.least(k * GROUP, F.lit(CONTEXT))
        begin = F.aggregate(F.slice("lengths", F.lit(1), k), F.lit(0), lambda total, n: total + n) - length(F.slice(turns, k * GROUP + 1 - lead, lead))
        state = F.struct(begin.alias("end"), F.lit("").alias("tail"), nothing.alias("found"))
        found = F.aggregate(F.slice(turns, k * GROUP + 1 - lead, lead + GROUP), state, step, lambda last: last["found"])
        return F.slice(found, lead + 1, F.lit(GROUP))

    # in groups, as each step copies what its group has found so far
    groups = F.sequence(F.lit(0), F.floor((F.size("turns") - 1) / GROUP).cast("int"))
    read = read.withColumn("lengths", F.transform(groups, lambda k: length(F.slice(turns, k * GROUP + 1, F.lit(GROUP)))))
    return read.select("doc_id", F.explode(F.flatten(F.transform(groups, places))).alias("place")).select("doc_id", "place.*")


def _stands_for_secret() -> Column:
    return F.col("value").rlike(PLACEHOLDER) | F.col("value").rlike(CALL) & ~F.col("before").rlike("[\"'`]$")


def _features() -> dict[str, Column]:
    value, before, size = F.col("value"), F.lower("before"), F.length("value")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern))
    return {
        "length": size,
        "transitions": count("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])") / size,
        "digits": count("[0-9]") / size,
        "capitals": count("[A-Z]") / size,
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")) / size,
        "path": (value.contains("/") | before.rlike(r"[/\\.]$")).cast("int"),
        "assigned": before.rlike("[=:]\\s*[\"']?$").cast("int"),
        "secret_words": before.rlike(f"({SECRET_WORDS})[\\w-]*\\W*$").cast("int"),
        "harmless_words": before.rlike(f"({HARMLESS_WORDS})\\W*$").cast("int"),
        "issued": value.rlike(ISSUED).cast("int"),
        "placeholder": _stands_for_secret().cast("int"),
    }


def _secret_by_format() -> Column:
    assigned = F.lower("before").rlike(rf"""({SECRET_WORDS})[\w-]*\\?["'`]?\s*{ASSIGNMENT}$""")
    return F.col("value").rlike(ISSUED) | assigned & ~_stands_for_secret()


def label_by_format(candidates: DataFrame) -> DataFrame:
    """Labelled findings for training where nobody has labelled any: a candidate is a secret if its
    issuer's format or an assignment to a secret's name says so, else not."""
    return candidates.select("value", "before", _secret_by_format().cast("double").alias("label"))


def training_rows(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """value, before, label and weight of at most `max_labelled` findings of each kind, whose weights add up to the same."""
    # a value that is a secret anywhere is learned from that place
    values = stored(labelled.groupBy("value").agg(F.max(F.struct("label", "before")).alias("best")).select("value", "best.before", "best.label"), "labelled")
    sizes = {label: min(n, max_labelled) for label, n in values.groupBy("label").count().collect()}
    kinds = [values.where(F.col("label") == label).orderBy(F.xxhash64("value"), "value").limit(max_labelled)
             .withColumn("weight", F.lit(max(sizes.values()) / n)) for label, n in sorted(sizes.items())]
    return reduce(DataFrame.union, kinds, values.limit(0).withColumn("weight", F.lit(1.0)))


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """The findings judged to be secrets: doc_id, value, start and score (above 0.5).

    labelled: findings with value, before (the text before it) and label (1.0 for a secret); by
    default the documents' own, labelled by format.
    """
    candidates = stored(find_candidates(docs), "candidates")
    known = training_rows(label_by_format(candidates) if labelled is None else labelled, max_labelled)
    features = _features()
    inputs = VectorAssembler(inputCols=list(features), outputCol="features")
    known = inputs.transform(known.select("label", "weight", *(c.cast("double").alias(k) for k, c in features.items()))).select("label", "weight", "features").cache()
    kinds = {row[0] for row in known.select("label").distinct().collect()}
    keep = ["doc_id", "value", "start"]
    if len(kinds) < 2:
        score = F.greatest(F.lit(max(kinds, default=1.0)), _secret_by_format().cast("double"))
        return candidates.select(*keep, score.alias("score")).where("score > 0.5")
    model = RandomForestClassifier(numTrees=20, maxDepth=6, seed=7, weightCol="weight").fit(known)
    known.unpersist()
    judged = model.transform(inputs.transform(candidates.select(*keep, *(c.cast("double").alias(k) for k, c in features.items()))))
    score = F.when(F.col("value").rlike(ISSUED), 1.0).otherwise(vector_to_array("probability")[1])
    return judged.select(*keep, score.alias("score")).where("score > 0.5")


def redact(docs: DataFrame, secrets: DataFrame, mark: str = "<secret>") -> DataFrame:
    """The documents with every secret in their text replaced; all other columns stay."""
    value = F.col("value")
    quoted = F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    pattern = F.when(value.rlike(PLAIN), F.concat(F.lit(f"(?<={ASSIGNMENT})"), quoted, F.lit("(?![A-Za-z0-9])"))).otherwise(quoted)
    longest_first = F.sort_array(F.collect_set(F.struct(F.length("value").alias("size"), pattern.alias("pattern"))), asc=False)
    longest = max(docs.columns, key=len)  # names that no column of docs has
    found = secrets.groupBy(F.col("doc_id").alias(f"{longest}_id")).agg(F.array_join(longest_first["pattern"], "|").alias(f"{longest}_values"))
    text = F.regexp_replace("text", F.col(f"{longest}_values"), F.lit(mark.replace("\\", "\\\\").replace("$", "\\$")))
    joined = docs.join(found, F.col("doc_id") == F.col(f"{longest}_id"), "left")
    return joined.withColumn("text", F.coalesce(text, "text")).select(*docs.columns)

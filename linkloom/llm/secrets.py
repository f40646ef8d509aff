"""Find credentials in texts and tell them from harmless look-alikes.

A pattern finds strings that could be secrets, by their form or by what stands before
them: whatever is assigned to a password, secret, token or key, the password in an
address, and the header of a private key.  A random forest then removes false
positives.  It sees the length of a string, how its characters follow each other,
how much of it dictionary words cover, whether it is part of a path, and the words
next to it.  The forest learns from labelled findings: a team's own, or the made-up
examples of :func:`example_findings`.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_KEY = r"(?<![A-Za-z0-9_+/\-])(?=[A-Za-z_+/\-]*+[0-9]|AKIA[A-Z]{16})[A-Za-z0-9_+/\-]{12,}+={0,2}"
"""A string of 12 or more characters as keys have them, with a digit or the prefix of an access key."""
# The shorter looks back come first, as they rule out most places at little cost.
_ASSIGNED = (
    r"""(?<=[\s:=>"'])(?<=[:=>]\s{0,4}["']?)"""
    r"""(?<=(?i:passw(?:or)?d|passphrase|pwd|secret|token|(?:(?<![a-z])|api|access|secret|private)key|(?-i:Key))[0-9]{0,2}["']?\s{0,4}[:=]{1,2}>?\s{0,4}["']?)"""
    r"""(?:(?<=["'])[^"'\r\n]++(?=["'])|[^\s"']*[^\s"',;.)\]}])"""
)
"""The whole value given to a password, secret, token or key, up to its closing quote or white space."""
_LOGIN = r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s/@]++(?=@)"
"""The password in an address such as ``scheme://user:password@host``."""
_PRIVATE_KEY = "-----BEGIN [A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----"
CANDIDATE = f"{_PRIVATE_KEY}|{_LOGIN}|{_ASSIGNED}|{_KEY}"
CONTEXT = 48
"""Characters looked at before and after a candidate."""

# Words that identifiers and placeholders are made of.
DICTIONARY = (
    "account address article backup banner build button chapter client config content data default demo document "
    "dummy example field file final form group header here html image index insert invoice item label level line "
    "list local main menu model module name node number object option order page paragraph part photo product "
    "profile project public record release report sample section server session setting shop site source static "
    "status style system table task template test text title update upload user value version view window your"
).split()
CREDENTIAL_WORDS = "api auth bearer credential key pass passwd password private pwd secret token".split()
HARMLESS_WORDS = "card checksum commit digest etag hash invoice isbn md5 order phone revision sha sha1 sha256 tracking uuid".split()
PLACEHOLDER = (
    r"(?i)^(?:<.*|\$.*|%.*%|\{.*|\[.*|\*+|x+|\.+|(?:my|your|the|some)?[-_ ]?(?:api|access|secret|db|user)?[-_ ]?"
    r"(?:pass|passw(?:or)?d|pwd|secret|token|key)|your[-_ ].*|changeme|example|none|null|nil|true|false|[a-z_]\w*(?:\.\w+)*[(\[].*|[a-z_]\w*\.[a-z_][\w.]*)$"
)
"""Stands for a value or computes it: ``<password>``, ``${TOKEN}``, ``your_key``, ``read_token()``, ``config.secret``."""

FEATURES = (
    "length",
    "digit_share",
    "upper_share",
    "hex_only",
    "digits_only",
    "distinct_share",
    "class_changes",
    "vowel_changes",
    "dictionary_share",
    "in_path",
    "assigned",
    "login",
    "private_key",
    "placeholder",
    "plain_word",
    "symbols",
    "credential_words",
    "harmless_words",
)


def _features(value: Column, before: Column, after: Column) -> dict[str, Column]:
    length = F.length(value)
    lower = F.lower(value)
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    any_of = lambda words: rf"(?i)(?<![a-z])(?:{'|'.join(sorted(words, key=len, reverse=True))})(?![a-z])"
    changes = "(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[a-z0-9]|(?<=[0-9])[A-Za-z]"
    return {
        "length": length,
        "digit_share": share("[0-9]"),
        "upper_share": share("[A-Z]"),
        "hex_only": value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"),
        "digits_only": value.rlike("^[0-9_+/-]+$"),
        "distinct_share": F.size(F.array_distinct(F.split(value, ""))) / length,
        "class_changes": share(changes),
        "vowel_changes": F.regexp_count(lower, F.lit("(?<=[aeiou])[b-df-hj-np-tv-z]|(?<=[b-df-hj-np-tv-z])[aeiou]")) / length,
        "dictionary_share": 1 - F.length(F.regexp_replace(lower, "|".join(DICTIONARY), "")) / length,
        "in_path": value.rlike("/.*/") | before.rlike(r"(?:[/\\.?&#]|://\S*)$") | after.rlike(r"^(?:\.[a-z]|[/\\])"),
        "assigned": before.rlike("""[=:]\\s*["']?$"""),
        "login": before.rlike(r"://[^\s/@]*:$") & after.startswith("@"),
        "private_key": value.startswith("-----BEGIN"),
        "placeholder": value.rlike(PLACEHOLDER),
        "plain_word": value.rlike("^(?:[A-Z]?[a-z]+|[0-9.]+)$"),
        "symbols": F.regexp_count(value, F.lit("[^A-Za-z0-9]")),
        "credential_words": F.regexp_count(before, F.lit(any_of(CREDENTIAL_WORDS))),
        "harmless_words": F.regexp_count(before, F.lit(any_of(HARMLESS_WORDS))),
    }


def _with_features(findings: DataFrame) -> DataFrame:
    columns = _features(F.col("value"), F.col("before"), F.col("after"))
    featured = findings.withColumns({name: columns[name].cast("double") for name in FEATURES})
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(featured).drop(*FEATURES)


def example_findings(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Made-up labelled findings: ``value, before, after, is_secret``.

    Every kind of secret and of look-alike comes up equally often, with random
    values.  Half of the rows have prose around them instead of the kind's own words.
    """
    i = F.col("id")
    hexadecimal = F.sha2(i.cast("string"), 256)
    letters = F.regexp_replace(F.base64(F.unhex(hexadecimal)), "[^A-Za-z0-9]", "x")
    number = F.regexp_replace(F.concat(F.xxhash64(i), F.xxhash64(i, i)).cast("string"), "-", "")
    word = lambda k: F.element_at(F.array(*[F.lit(w) for w in DICTIONARY]), (F.pmod(F.xxhash64(i, F.lit(k)), F.lit(len(DICTIONARY))) + 1).cast("int"))
    cut = lambda text, least, most: F.substring(text, F.lit(1), (F.pmod(F.xxhash64(i, F.lit(9)), F.lit(most - least + 1)) + least).cast("int"))
    name = lambda k, size: F.translate(F.substring(F.sha2(F.concat(i.cast("string"), F.lit(f"/{k}")), 256), 1, size), "0123456789abcdef", "aeioubcdlmnrstpk")
    one_of = lambda *texts: F.element_at(F.array(*[F.lit(t) for t in texts]), (F.pmod(F.xxhash64(i, F.lit(8)), F.lit(len(texts))) + 1).cast("int"))
    # value, words before, words after, whether the value is a secret wherever it stands, is_secret
    kinds = [
        (F.concat(F.lit("AKIA"), F.substring(F.upper(letters), 1, 16)), "id ", " for", True, 1),
        (F.concat(F.lit("ghp_"), F.substring(letters, 1, 36)), "token: ", "", True, 1),
        (F.substring(letters, 1, 40), 'secret_key = "', '"', True, 1),
        (F.substring(hexadecimal, 1, 40), 'token = "', '"', False, 1),
        (cut(hexadecimal, 14, 32), "password=", " ", False, 1),
        (cut(letters, 14, 32), "api_key: ", "", False, 1),
        (F.substring(hexadecimal, 1, 40), "fixed in commit ", " and", False, 0),
        (hexadecimal, "sha256 checksum ", "", False, 0),
        (F.substring(number, 1, 16), "card ", " was", True, 0),
        (cut(number, 12, 20), "order number ", ".", True, 0),
        (F.concat_ws("-", F.substring(hexadecimal, 1, 8), F.substring(hexadecimal, 9, 4), F.substring(hexadecimal, 13, 4), F.substring(hexadecimal, 17, 4), F.substring(hexadecimal, 21, 12)), "uuid ", "", True, 0),
        (F.concat_ws("-", word(1), word(2), F.substring(number, 1, 4)), "see ", " for", True, 0),
        (F.concat_ws("_", word(3), F.substring(number, 1, 3), word(4), word(5)), "key = ", "", True, 0),
        (F.concat(F.lit("/"), word(1), F.lit("/"), word(2), F.lit("/"), F.substring(hexadecimal, 1, 12)), "https://www.example.com", ".html", True, 0),
        (F.concat(F.initcap(name(1, 6)), F.substring(number, 1, 4)), "password=", "", False, 1),
        (F.concat_ws("-", name(1, 7), name(2, 5), name(3, 7)), 'password = "', '"', False, 1),
        (F.concat(F.initcap(name(1, 2)), one_of("@", "#", "$", "%"), name(2, 5), one_of("!", "?", "&", "*"), F.substring(number, 1, 4)), "password: ", "", False, 1),
        (F.concat(name(1, 6), F.substring(number, 1, 2), name(2, 3)), "postgres://app:", "@db/x", False, 1),
        (one_of("-----BEGIN RSA PRIVATE KEY-----", "-----BEGIN PRIVATE KEY-----", "-----BEGIN OPENSSH PRIVATE KEY-----"), "", " ", True, 1),
        (one_of("<password>", "${DB_PASSWORD}", "your_password", "changeme", "read_token()", "config.secret", "None", "********"), 'password = "', '"', False, 0),
        (one_of("<password>", "${DB_PASSWORD}", "password", "secret"), "postgres://user:", "@host/x", False, 0),
        (name(1, 7), "password: ", " and", False, 0),
        (word(1), 'key = "', '"', False, 0),
    ]
    kind = F.pmod(i, F.lit(len(kinds))).cast("int")
    prose = F.pmod(F.xxhash64(i, F.lit(7)), F.lit(2)) == 0
    options = []
    for value, before, after, anywhere, secret in kinds:
        around = [F.when(prose, F.lit(f"{w}")).otherwise(F.lit(own)) if anywhere else F.lit(own) for w, own in ((" with the ", before), (" and the ", after))]
        options.append(F.struct(value.alias("value"), around[0].alias("before"), around[1].alias("after"), F.lit(secret).alias("is_secret")))
    return spark.range(rows).select(F.element_at(F.array(*options), kind + 1).alias("row")).select("row.*")


def train_secret_forest(findings: DataFrame, trees: int = 24, depth: int = 8) -> RandomForestClassificationModel:
    """A forest from labelled findings ``value, before, after, is_secret`` (0 or 1)."""
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=trees, maxDepth=depth, seed=10)
    # A copy leaves out the training summary, which holds the session and cannot always be sent to tasks.
    return forest.fit(_with_features(findings.withColumn("is_secret", F.col("is_secret").cast("double")))).copy()


def find_candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, text_key, start, value, before, after`` of every string that could be a secret; ``start`` counts from 1."""
    text = F.col("text")
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key"))
    rows = rows.filter(text.rlike(CANDIDATE))
    rows = rows.select(
        "doc_id", "text_key", F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("values"), F.split(text, CANDIDATE, -1).alias("gaps")
    )
    # Between the values lie the gaps, so the text up to a value is all gaps and values before it.
    between = F.transform(
        "values",
        lambda value, k: F.struct(
            value.alias("value"),
            F.length(F.element_at("gaps", k + 1)).alias("gap"),
            F.right(F.element_at("gaps", k + 1), F.lit(CONTEXT)).alias("before"),
            F.left(F.element_at("gaps", k + 2), F.lit(CONTEXT)).alias("after"),
        ),
    )
    rows = rows.select("doc_id", "text_key", between.alias("found"))
    ends = F.transform("found", lambda one: one["gap"] + F.length(one["value"]))
    starts = F.aggregate(
        ends, F.array(F.lit(1)), lambda done, size: F.concat(done, F.array(F.element_at(done, -1) + size))
    )
    rows = rows.select("doc_id", "text_key", "found", starts.alias("starts"))
    rows = rows.select("doc_id", "text_key", "starts", F.posexplode("found").alias("k", "one"))
    start = F.element_at("starts", F.col("k") + 1) + F.col("one.gap")
    return rows.select("doc_id", "text_key", start.alias("start"), "one.value", "one.before", "one.after")


def scan_secrets(
    docs: DataFrame, forest: RandomForestClassificationModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every candidate with the forest's judgement.

    Returns ``doc_id, start, length, value_sha256, probability, is_secret, text_key``,
    one row per place in a text.  The value itself is not returned.  Null and empty
    texts give no rows; repeated rows give repeated findings.
    """
    judged = forest.transform(_with_features(find_candidates(docs, id_column, text_column)))
    probability = F.element_at(vector_to_array("probability"), 2)
    return judged.select(
        "doc_id",
        "start",
        F.length("value").alias("length"),
        F.sha2("value", 256).alias("value_sha256"),
        probability.alias("probability"),
        (probability >= 0.5).alias("is_secret"),
        "text_key",
    )

"""Find credentials in texts with a pattern, and let a random forest drop the false alarms."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.llm.lookup import lookup_join
from feedweave.session import cut_lineage
from feedweave.sources.tables import read_table

#: A name with a credential word in it, or a bearer scheme or option, up to where its value begins.
WORD = r"(?i:passw|passphrase|passcode|pass(?![a-z])|pwd|secret|token|api[_.-]?key|access[_.-]?key|private[_.-]?key|authoriz|auth(?!or)|credential)"
ASSIGNED = (
    rf"(?<![\w.+/-])(?:(?=[\w.+/-]*?{WORD})(?:--[\w-]++\s++|[\w.+/-]++(?:\s(?i:key))?[\"'`\]]{{0,2}}\s*+(?:[=:]++>?|(?:is|was)(?=\s))\s*+)|(?i:bearer)\s++)"
    r"(?:(?i:bearer|basic|token)\s++)?(?!\w++://)"
)
#: A value in quotes, or up to white space or a quote; marks at its end don't count, nor does a next `;name=value`.
VALUE = (
    r"(?<=\")[^\"\\\n]++(?:\\.[^\"\\\n]*+)*+(?=\")|(?<=')[^'\\\n]++(?:\\.[^'\\\n]*+)*+(?=')|(?<=`)[^`\n]++(?=`)"
    r"|(?:[^\s\"'`.:)\]}>;&,]|(?:[.:)\]}>]|[;&,](?![\w-]++=[^\s=]))++(?=[^\s\"'`;&,]))++"
)
KNOWN_KEY = (
    r"(?:(?:AKIA|ASIA|AIDA|AROA)[A-Z0-9]{12,}|gh[pousr]_\w{16,}|github_pat_\w{16,}|glpat-[\w-]{16,}|xox[a-z]-[\w-]{10,}|[sr]k[_-][\w-]{16,}"
    r"|AIza[\w-]{30,}|ya29\.[\w.-]{16,}|npm_\w{16,}|hf_\w{16,}|SG\.[\w.-]{16,}|eyJ[\w-]{8,}\.[\w-]+(?:\.[\w-]+)?)"
)
#: What may be a secret: the value of a credential's name, the password in a URL, a private key's block, a key with a
#: known beginning, or a run of at least 16 key characters with a digit among them.
KINDS = [
    (ASSIGNED + r"[\"'`]?", VALUE),
    (r"://[^\s/?#@\"'`:]*+:", r"[^\s/\"'`<>]+(?=@)"),
    (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", r"(?:[^-]|-(?!----))++"),
    (r"(?<![A-Za-z0-9])", KNOWN_KEY),
    (r"(?<![A-Za-z0-9+/_-])", r"(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}"),
]
#: Groups 6, 7 and 8 hold up to 60 characters of the text before the value, the value, and up to 30 after it.
CANDIDATE = (
    "(?:" + "|".join(f"{lead}(?=({value}))" for lead, value in KINDS) + ")"
    r"(?<=((?s:\A.{0,59}|.{60})))(\1|\2|\3|\4|\5)(?=((?s:.{0,30})))"
)
REDACTED = "[secret]"
CREDENTIAL_WORD = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|private|auth|bearer|credential)\W*(\w+\W+)?$"
HARMLESS_WORD = r"(?i)(commit|sha\d*|md5|digest|checksum|hash|uuid|guid|id|isbn|card|phone|order|version|file|path|example)\W*$"
TEST_PATH = r"(?i)(test|example|sample|fixture|mock|docs?/)"

#: Findings with their labels, made up by rule: is it a secret, the text before it, how to make the value from a
#: random hex string `h`, the text after it, and the path of its file.
LABELLED = [
    (1, 'the token = "', "substring(h, 1, 40)", '" and', "notes"),
    (1, 'THE TOKEN = "', "upper(substring(h, 1, 40))", '"!! AND', "notes"),
    (1, "api_key: ", "substring(base64(unhex(h)), 1, 32)", "\n", "config/service.yml"),
    (1, "Authorization: Bearer ", "substring(base64(unhex(h)), 1, 43)", " ", "log"),
    (1, "password=", "substring(base64(unhex(h)), 3, 20)", ";", "src/settings"),
    (1, "export AWS_SECRET_ACCESS_KEY=", "substring(base64(unhex(h)), 1, 40)", "\n", "deploy.sh"),
    (1, "we use ", "concat('sk_live_', substring(base64(unhex(h)), 1, 24))", " for it", "chat"),
    (1, 'password = "', "concat(substring(h, 1, 3), '&', upper(substring(h, 4, 2)), 'rx!', substring(h, 6, 2))", '"', "src/settings"),
    (1, "DB_PASSWORD=", "concat(translate(substring(h, 1, 6), '0123456789', 'ghijklmnop'), substring(h, 7, 2), 'mn')", "\n", "deploy.sh"),
    (1, "the password is ", "concat(translate(substring(h, 1, 5), '0123456789', 'ghijklmnop'), ascii(h), '#K')", " and", "chat"),
    (1, "LOGIN_PASS=", "concat(element_at(array('dragon', 'summer', 'monkey', 'coffee'), 1 + ascii(h) % 4), ascii(h) % 10, element_at(array('dragon', 'river', 'monkey', ''), 1 + ascii(h) % 4))", "\n", "deploy.sh"),
    (1, "passwd: ", "translate(substring(h, 1, 9), '0123456789', 'qrstuvwxyz')", "\n", "config/service.yml"),
    (1, "mysql://admin:", "concat(upper(substring(h, 1, 2)), translate(substring(h, 3, 6), '0123', 'wxyz'))", "@db.host/x", "notes"),
    (1, "redis://u:", "translate(substring(h, 1, 8), '0123456789', 'ghijklmnop')", "@cache:6379", "chat"),
    (1, "the key id ", "concat('AKIA', translate(upper(substring(h, 1, 16)), '0123456789', 'GHIJKLMNOP'))", " was", "notes"),
    (1, "use ", "concat('ghp_', substring(base64(unhex(h)), 1, 30))", " here", "chat"),
    (1, "-----BEGIN PRIVATE KEY-----", "concat('\n', base64(unhex(concat(h, h, h))), '\n')", "-----END", "notes"),
    (0, "the password is ", "element_at(array('wrong', 'required', 'expired', 'missing', 'too'), 1 + ascii(h) % 5)", " for", "chat"),
    (0, "the secret: ", "element_at(array('patience', 'work', 'never', 'good', 'start'), 1 + ascii(h) % 5)", " and", "notes"),
    (0, "password=", "element_at(array('$PASSWORD', concat('$', '{DB_PASS}'), '<password>', '********', 'os.environ[', 'None', 'getpass()'), 1 + ascii(h) % 7)", "\n", "src/settings"),
    (0, "max_tokens: ", "cast(ascii(h) * 16 as string)", "\n", "config/service.yml"),
    (0, "reverted in commit ", "substring(h, 1, 40)", " last", "notes"),
    (0, "sha256:", "h", "\n", "package.lock"),
    (0, "checksum ", "substring(h, 1, 32)", " ok", "log"),
    (0, "id ", "concat_ws('-', substring(h, 1, 8), substring(h, 9, 4), substring(h, 13, 4), substring(h, 17, 12))", " was", "log"),
    (0, "of the house and ", "translate(substring(h, 1, 16), 'abcdef', '135790')", " in the", "notes"),
    (0, "CALL. ", "translate(substring(h, 1, 16), 'abcdef', '246801')", "!! THEN", "notes"),
    (0, "see ", "concat('docs/version-', substring(h, 1, 1), '/final-report-file')", " for", "notes"),
    (0, 'token = "', "concat('your-token-goes-here-', ascii(h) % 10)", '"', "docs/example"),
    (0, "in the ", "concat('underandinghouse', ascii(h) % 10, '/readingtheword')", " of", "notes"),
]
#: Words that placeholders, paths and names are made of.
COMMON_WORDS = (
    "access account address api auth build change client code config data date default demo doc docs dummy example file final goes guide here "
    "house http https image index insert item json key lib list local log main model name number order package page part password path "
    "placeholder project put python read reading release replace report sample secret server service site source src static test text the "
    "time token type under update usr user value version view web with word www your"
).split()
FEATURES = ["length", "transitions", "variety", "digits", "known", "slashes", "credential", "harmless", "quoted", "assigned", "test_path", "login", "known_key", "reference", "stated_word"]


def describe(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the forest's features to rows of (value, before, after, path)."""
    n = F.length("value")
    changes = F.regexp_count("value", F.lit(r"[a-z](?![a-z])|[A-Z](?![A-Z])|[0-9](?![0-9])"))
    parts = F.regexp_extract_all(F.lower("value"), F.lit(r"[a-z]{3,}"), F.lit(0))
    known = F.aggregate(F.array_intersect(parts, F.array(*map(F.lit, dictionary))), F.lit(0), lambda a, w: a + F.length(w))
    flag = {
        "credential": F.col("before").rlike(CREDENTIAL_WORD), "harmless": F.col("before").rlike(HARMLESS_WORD),
        "quoted": F.col("before").rlike("[\"'`]$"), "assigned": F.col("before").rlike("[=:]\\W*$"), "test_path": F.col("path").rlike(TEST_PATH),
        "login": F.col("before").rlike(r"://[^\s/]*:$|PRIVATE KEY-----$"), "known_key": F.col("value").rlike(f"^{KNOWN_KEY}"),
        "reference": F.col("value").rlike(r"^[$<{%*]|[(\[]|^(?i:none|null|true|false)$"),
        "stated_word": F.col("before").rlike(r"\s$") & F.col("value").rlike("^[A-Za-z]?[a-z]+$"),
    }
    return findings.withColumns({
        "length": n.cast("double"), "transitions": changes / n, "variety": F.size(F.array_distinct(F.split("value", ""))) / F.least(n, F.lit(40)),
        "digits": F.regexp_count("value", F.lit("[0-9]")) / n, "known": known / n, "slashes": F.regexp_count("value", F.lit("[/_-]")) / n,
        **{k: F.coalesce(v, F.lit(False)).cast("double") for k, v in flag.items()},
    })


def labelled_findings(spark: SparkSession, each: int = 150) -> DataFrame:
    """(value, before, after, path, label): `each` findings of every kind in LABELLED."""
    rows = spark.range(each).withColumn("h", F.sha2(F.col("id").cast("string"), 256))
    kinds = [
        rows.select(F.expr(value).alias("value"), F.lit(before).alias("before"), F.lit(after).alias("after"), F.lit(path).alias("path"), F.lit(float(label)).alias("label"))
        for label, before, value, after, path in LABELLED
    ]
    return reduce(DataFrame.unionAll, kinds).coalesce(1)


def train_forest(findings: DataFrame, dictionary: list[str], trees: int = 20) -> RandomForestClassificationModel:
    """Fit the forest to labelled findings."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(describe(findings, dictionary))
    return RandomForestClassifier(numTrees=trees, maxDepth=6, featureSubsetStrategy="onethird", seed=7).fit(rows.select("features", "label"))


def find_candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, path, ordinal, value, before, after) of each match of the pattern in whole texts."""
    before, value, after = (F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(group)).alias(name) for group, name in ((6, "before"), (7, "value"), (8, "after")))
    found = docs.filter(F.col("text").rlike(CANDIDATE)).select("doc_id", F.col("source").alias("path"), F.arrays_zip(before, value, after).alias("found"))
    return found.select("doc_id", "path", F.posexplode("found").alias("ordinal", "m")).select(
        "doc_id", "path", (F.col("ordinal") + 1).alias("ordinal"), "m.value", "m.before", "m.after"
    )


def scan(docs: DataFrame, findings: DataFrame | None = None, least: float = 0.5, known_words: int = 1000) -> DataFrame:
    """(doc_id, ordinal, value, before, after, score, is_secret): every candidate of (doc_id, text, source).

    The forest is trained on `findings` (value, before, after, path, label), or on
    those that `labelled_findings` makes.  Its dictionary holds common words and the
    `known_words` most frequent words right before candidates of the whole corpus.
    Null and empty texts have no candidates; repeated rows are scanned each; ordinal
    numbers the candidates of a text.
    """
    spark = docs.sparkSession
    candidates = cut_lineage(find_candidates(docs))
    near = candidates.select(F.explode(F.regexp_extract_all(F.lower("before"), F.lit(r"\b[a-z]{3,}\b"), F.lit(0))).alias("word"))
    frequent = near.groupBy("word").count().orderBy(F.desc("count"), "word").limit(known_words)
    dictionary = sorted({*COMMON_WORDS, *(r.word for r in frequent.collect())})
    forest = train_forest(findings or labelled_findings(spark), dictionary)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(describe(candidates, dictionary))
    score: Column = vector_to_array("probability")[1]
    return forest.transform(rows).select("doc_id", "ordinal", "value", "before", "after", score.alias("score"), (score >= least).alias("is_secret"))


def redact(docs: DataFrame, **options) -> DataFrame:
    """The documents with each secret in their texts replaced by a mark; other texts stay as they are.

    A secret goes wherever it stands in its text, but not as a part of a longer word.
    """
    quoted = F.concat(F.lit(r"\Q"), F.replace("value", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    longest_first = F.sort_array(F.collect_set(F.struct(F.length("value").alias("n"), quoted.alias("quoted"))), asc=False)
    secrets = scan(docs, **options).filter("is_secret").groupBy("doc_id").agg(F.array_join(longest_first["quoted"], "|").alias("_secrets"))
    edge = r"(?!(?<=[A-Za-z0-9])[A-Za-z0-9])"
    clean = F.regexp_replace("text", F.concat(F.lit(f"{edge}(?:"), "_secrets", F.lit(f"){edge}")), F.lit(REDACTED))
    marked = lookup_join(docs, secrets, ["doc_id"], "doc_id", salts=1)
    return marked.withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(clean)).select(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate for a secret in the documents, with the forest's verdict."""
    return scan(read_table(spark, data_dir, "documents"))

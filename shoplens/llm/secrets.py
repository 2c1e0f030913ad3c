"""Find credentials in texts and tell them from look-alikes with a random forest.

Candidates are long runs of key characters, any value assigned after a word
such as password, passwords in addresses, and the bodies of private-key blocks.
The forest judges each by its length,
its kinds of characters and their changes, how much of it is made of known
words, whether the corpus uses it as a common word, whether it is part of a
path or of code, and the words around it.  It is trained on labelled findings; a set made by rule comes with
the library, and triaged findings of one's own can replace it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import Scratch

CONTEXT_CHARS = 40
#: The text before a place and after it.  A lookbehind tries short spans first and counts some characters twice.
BEFORE = rf"(?<=((?s:\A.{{0,{2 * CONTEXT_CHARS}}}|.{{{CONTEXT_CHARS}}})))"
AFTER = rf"(?=((?s:.{{0,{CONTEXT_CHARS}}})))"
#: Groups: before, candidate, after.  A run without a digit must be longer than almost any word.
CANDIDATE = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{16})(?=[A-Za-z+/_-]{0,64}[0-9]|[A-Za-z]{28})" + BEFORE
             + r"([A-Za-z0-9+/_-]{16,}={0,2})" + AFTER)
#: The same groups.  Only the name and sign are used up, so a value may itself hold the next name.
ASSIGNED = (r"(?i)(?:(?:token|secret|passw|passphrase|pwd|api.?key|access.?key|private.?key|credential|auth|signature)"
            r"[\w.-]{0,40}[\"'\]]{0,2}\s{0,4}(?:=>|:=|=|:)\s{0,4}(?:(?:bearer|basic)\s{1,4})?|\bbearer\s{1,4})[\"']?" + BEFORE
            + r"(?=((?<=\")[^\"\r\n]+(?=\")|(?<=')[^'\r\n]+(?=')|(?<![\"'])[^\s\"']\S*(?<![,;.:)\]}>\"'])|[^\s\"']+)"
            + AFTER + ")")
#: The same groups: the password in an address, and everything between the marks of a private key.
ADDRESS = r"://[^\s:/@]{0,64}:" + BEFORE + r"([^\s:/@]+)(?=@)" + AFTER
KEY_BLOCK = (r"PRIVATE KEY-----\s*" + BEFORE + r"([A-Za-z0-9+/=][A-Za-z0-9+/=\s]{14,}[A-Za-z0-9+/=])(?=\s*-----END)" + AFTER)
#: A word is common if the texts use it this often besides the places where it is a candidate.
COMMON_USES = 5

#: Words that make up file names and identifiers rather than keys.
KNOWN_WORDS = ("access|account|admin|api|app|archive|backup|base|build|cache|client|code|config|copy|data|date|default|"
               "dev|doc|example|file|final|group|home|host|image|index|info|item|key|lib|list|local|log|main|model|"
               "module|name|new|node|number|order|package|page|part|path|prod|product|profile|project|python|record|"
               "release|report|request|sample|server|service|session|site|source|test|text|time|type|update|user|"
               "value|version|web|your")
SECRET_WORDS = r"://[^\s/]*:$|token|secret|passw|api.?key|access.?key|private|credential|bearer|auth|signature"
HARMLESS_WORDS = "commit|sha-?\\d|md5|checksum|digest|etag|revision|uuid|guid|build|version|href|src|http|image"
#: Values that stand for a missing or later one, and common words of prose.
PLAIN_WORDS = ("none|null|nil|true|false|yes|no|required|optional|string|str|int|bool|bytes|undefined|empty|missing|"
               "invalid|expired|unknown|hidden|redacted|changeme|bearer|basic|token|secret|password|key|the|a|an|and|or|"
               "it|is|are|was|be|to|of|in|on|for|with|from|this|that|these|we|you|i|he|she|they|never|always|not|all|"
               "must|should|can|see|use|enter|how|what|when|why|who|where|if|as|at|by|one|two|new|old|my|our|their")
#: Expressions and placeholders that a program fills in.
CODE = r"^[\w.]*\w[(\[]|^[$%]?[{<(]|^\$\w|^%\w|^(self|os|args|config|settings|process|env|request|this)\."
FEATURES = ["size", "digits", "capitals", "symbols", "changes", "variety", "words", "code", "path", "secret_near",
            "harmless_near", "assigned", "quoted", "common", "clusters"]


def describe(found: DataFrame) -> DataFrame:
    """Add the forest's inputs to findings with the columns before, candidate, after and common (0.0 or 1.0)."""
    candidate, before = F.col("candidate"), F.lower("before")
    size = F.length(candidate).cast("double")

    def share(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / size

    covered = size - F.length(F.regexp_replace(F.lower(candidate), f"({KNOWN_WORDS})s?", ""))
    path = candidate.contains("/") & ~candidate.rlike("[+=]") | F.col("before").rlike(r"[/\\.]$") | F.col("after").rlike(
        r"^[/\\]|^\.[a-z]{2,4}\b")
    return found.withColumns({
        "size": size, "digits": share("[0-9]"), "capitals": share("[A-Z]"), "symbols": share(r"[^\w\s/-]"),
        "changes": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "variety": F.size(F.array_distinct(F.split(candidate, ""))) / F.least(size, F.lit(16.0)),
        "words": F.when(F.lower(candidate).rlike(f"^({PLAIN_WORDS})$"), 1.0).otherwise(covered / size),
        "code": candidate.rlike(CODE).cast("double"),
        "path": path.cast("double"),
        "secret_near": before.rlike(SECRET_WORDS).cast("double"),
        "harmless_near": before.rlike(HARMLESS_WORDS).cast("double"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$|bearer\s+$|-----\s*$").cast("double"),
        # Words of natural languages hardly put so many consonants together as random letters do.
        "clusters": F.regexp_count(F.lower(candidate), F.lit("[bcdfghjklmnpqrstvwxz]{4}")) * 8.0 / size,
        "quoted": before.rlike("[\"']$").cast("double")})


def made_findings(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Labelled findings made by rule from hashes, ``rows`` of each kind; none of the keys is real.

    Columns: before, candidate, after, common (1.0 for a common word) and label (1.0 for a credential).
    """
    digest = F.sha2(F.concat(F.lit("finding "), F.col("id").cast("string")), 512)

    def draw(salt: str, n: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")

    def pick(salt: str, *texts: str) -> Column:
        return F.element_at(F.array(*map(F.lit, texts)), draw(salt, len(texts)) + 1)

    def word(salt: str) -> Column:
        return F.element_at(F.split(F.lit(KNOWN_WORDS), r"\|"), draw(salt, 60) + 1)

    hexes = F.substring(digest, F.lit(1), F.element_at(F.array(F.lit(32), F.lit(40), F.lit(64)), draw("length", 3) + 1))
    mixed = F.substring(F.regexp_replace(F.base64(F.unhex(digest)), "[=\r\n]", ""), F.lit(1), 20 + draw("cut", 25))
    key = F.when(draw("kind", 5) < 3, F.when(draw("case", 6) == 0, F.upper(hexes)).otherwise(hexes)).otherwise(mixed)
    number = draw("number", 3000).cast("string")
    name = F.concat_ws("_", word("a"), word("b"), word("c"), number)
    filler = pick("filler", "of the report ", "", "see also ", "in this text, ", "and then\n", "x | ")
    kind = draw("row", 12)
    real = kind < 5
    # Keys of letters alone, beside long words and names made of syllables.
    random_letters = F.translate(F.substring(digest, F.lit(1), 28 + draw("long", 12)), "0123456789abcdef", "qzxkwvjhgfbtrnlm")
    syllable = lambda salt: pick(salt, "ver", "con", "ti", "ra", "heit", "ment", "lo", "sta", "un", "ing", "re", "ba")
    long_word = F.concat(*(syllable(f"s{i}") for i in range(12)))
    lead = F.when(real, F.concat(
        pick("owner", "", "my_", "github ", "AWS "),
        pick("lead", "token", "secret", "password", "api_key", "API-KEY", "access_key", "TOKEN", "auth_token", "client_secret"),
        pick("sign", " = \"", "=", ": ", ": '", "=\"", " = ")))
    lead = (lead.when(kind == 10, pick("says", "the api key is ", "token ", "my secret key ", "access key ", "key: "))
            .when(kind == 11, pick("word", "", "the ", "a "))
            .when(kind == 5, pick("sum", "commit ", "sha256:", "md5 ", "checksum = ", "ETag: \"", "revision "))
            .when(kind == 6, pick("use", "call ", "name = ", "import ", "token = ", "key: "))
            .when(kind == 7, pick("at", "https://example.org/", "open /", "src=\"/", "see "))
            .when(kind == 8, pick("card", "number ", "call ", "id ", "", "order: ")).otherwise(pick("word", "", "the ", "a ")))
    candidate = (F.when(kind == 10, random_letters).when(kind == 11, long_word).when(real | (kind == 5), key).when(kind == 6, name)
                 .when(kind == 7, F.concat_ws("/", word("d"), word("e"), name))
                 .when(kind == 8, F.lpad(F.abs(F.xxhash64("id")).cast("string"), 16, "4"))
                 .otherwise(F.concat(F.repeat(pick("letter", "x", "0", "ab", "your", "1234"), 5 + draw("times", 9)), number)))
    keys = (spark.range(0, rows, numPartitions=4)
            .select(F.concat(filler, lead).alias("before"), candidate.alias("candidate"),
                    pick("after", "\"", " ", "", "'\n", " and", ".html").alias("after"), F.lit(0.0).alias("common"),
                    (real | (kind == 10)).cast("double").alias("label"))
            .where(F.length("candidate") >= 16))

    # Values assigned after a secret word: passwords of any make, and what else stands in such places.
    letters = F.translate(F.substring(digest, F.lit(1), 5 + draw("letters", 11)), "0123456789", "ghiklmnopr")
    capital = F.initcap(letters)
    symbol = pick("symbol", "!", ".", "$", "@", "#", "&", "*", "?", "%", "-", "_", "+")
    password = F.element_at(F.array(
        letters, capital, F.concat(letters, number), F.concat(capital, symbol, number), F.concat(letters, symbol, capital),
        F.concat(F.substring(mixed, 1, 5), symbol, F.substring(mixed, 6, 6), symbol), F.substring(mixed, F.lit(1), 6 + draw("short", 10)),
        F.concat(F.lower(letters), F.lit(" "), F.reverse(letters), F.lit(" "), word("e"))), draw("make", 8) + 1)
    plain = F.element_at(F.split(F.lit(PLAIN_WORDS), r"\|"), draw("plain", PLAIN_WORDS.count("|") + 1) + 1)
    unreal = F.element_at(F.array(
        plain, F.initcap(plain), word("f"), F.concat_ws("_", word("f"), word("g")),
        F.concat(pick("object", "os.environ[", "get_", "self.", "config.", "args.", "settings."), word("f"), pick("call", "(", "()", "", "]")),
        F.concat(pick("open", "${", "{{", "<", "$", "%("), word("f"), pick("close", "}", "}}", ">", "", ")s")),
        F.repeat(pick("letter", "x", "*", ".", "0", "-"), 3 + draw("times", 9))), draw("unreal", 7) + 1)
    good = draw("good", 2) == 1
    # A word of prose after "token:" looks like a simple password; only the corpus tells them apart.
    prose = ~good & (draw("prose", 3) == 0)
    block = good & (draw("block", 12) == 0)
    address = draw("address", 8) == 0
    owner = F.concat(filler, pick("owner", "", "my_", "db_", "user "), pick(
        "name", "password", "passwd", "token", "secret", "auth", "PASSWORD", "api_key", "credentials"))
    quote = pick("quote", "", "\"", "'")
    values = spark.range(0, rows, numPartitions=4).select(
        F.when(block, "-----BEGIN RSA PRIVATE KEY-----\n").when(address, pick("scheme", "postgres://admin:", "https://me:", "redis://:"))
        .otherwise(F.concat(owner, pick("equals", " = ", "=", ": ", ":"), quote)).alias("before"),
        F.when(block, F.concat(mixed, F.lit("/k+\n"), F.reverse(mixed))).when(good, password).when(prose, letters)
        .otherwise(unreal).alias("candidate"),
        F.when(block, "\n-----END RSA PRIVATE KEY-----").when(address, "@db.example.org")
        .otherwise(F.concat(quote, pick("end", "", " ", "\n", " and"))).alias("after"),
        prose.cast("double").alias("common"), good.cast("double").alias("label"))
    return keys.unionAll(values.where(F.length("candidate") > 0))


def train_filter(findings: DataFrame, trees: int = 50, depth: int = 12, seed: int = 9) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings (before, candidate, after, label)."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(describe(findings))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(rows.select("features", "label"))


def _places(text: str) -> Column:
    """Different places of all candidates: before, candidate and after."""
    found = [F.arrays_zip(*(F.regexp_extract_all(text, F.lit(pattern), F.lit(i)).alias(name)
                            for i, name in enumerate(["before", "candidate", "after"], 1)))
             for pattern in (CANDIDATE, ASSIGNED, ADDRESS, KEY_BLOCK)]
    return F.array_distinct(F.concat(*found))


def _whole(candidate: str) -> Column:
    """Pattern of a candidate that isn't part of a longer word."""
    quoted = F.replace(F.col(candidate), F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    return F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), quoted, F.lit(r"\E(?![A-Za-z0-9])"))


def common_words(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Those candidates in ``found``, in lower case, that all texts together use as ordinary words.

    Every word is counted before the counts meet the candidates, so a task shuffles each different word
    once, however often the texts use it and however many candidates there are.
    """
    asked = (found.where(F.col("candidate").rlike(r"^\p{L}+$"))
             .groupBy(F.lower("candidate").alias("common_word")).agg(F.count("*").alias("places")))
    words = docs.select(F.explode(F.split(F.lower("text"), " ")).alias("common_word"))
    # Only words of letters are asked for; lower case can add marks to them.
    used = words.where(F.col("common_word").rlike(r"^[\p{L}\p{M}]+$")).groupBy("common_word").count()
    return (used.join(asked, "common_word")
            .where(F.col("count") >= F.col("places") + COMMON_USES).select("common_word"))


def find_secrets(docs: DataFrame, model: RandomForestClassificationModel | None = None,
                 threshold: float = 0.5) -> DataFrame:
    """Every different candidate of every whole text, with the forest's decision.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns
    doc_id, text_hash, candidate, first_char (from 1), places (how often the text holds
    it as a whole value), probability and is_secret.  The forest judges each place by the words
    around it, and the most suspicious place decides.  Null and empty texts
    have no candidates.  Repeated rows give repeated findings.
    """
    model = model or train_filter(made_findings(docs.sparkSession))
    found = (docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
             .select("row", "doc_id", "text", F.explode(_places("text")).alias("place"))
             .select("row", "doc_id", "text", "place.*"))
    found = found.select(
        "row", "doc_id", "candidate", "before", "after", F.expr("locate(candidate, text)").alias("first_char"),
        F.regexp_count("text", _whole("candidate")).alias("places"), F.xxhash64("text").alias("text_hash"))
    found = Scratch(docs.sparkSession, "secrets").store(found)
    found = (found.join(common_words(docs, found), F.lower("candidate") == F.col("common_word"), "left")
             .withColumn("common", F.col("common_word").isNotNull().cast("double")))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(describe(found))
    return (model.transform(rows).withColumn("probability", vector_to_array("probability")[1])
            .groupBy("row", "doc_id", "text_hash", "candidate", "first_char", "places").agg(F.max("probability").alias("probability"))
            .drop("row").withColumn("is_secret", F.col("probability") >= threshold))


def redact_secrets(docs: DataFrame, findings: DataFrame, mask: str = "<secret>") -> DataFrame:
    """Replace found secrets in the texts of their documents; other columns and all rows stay."""
    pattern = _whole("candidate")
    secrets = (findings.where("is_secret").groupBy(F.col("doc_id").alias("secret_doc"), F.col("text_hash").alias("secret_text"))
               .agg(F.reverse(F.sort_array(F.collect_set(F.struct(F.length("candidate"), pattern.alias("pattern"))))).alias("secrets")))
    cleaned = F.when(F.col("secrets").isNull(), F.col("text")).otherwise(F.aggregate(
        "secrets", F.col("text"), lambda text, secret: F.regexp_replace(text, secret["pattern"], F.lit(mask))))
    # The text's hash keeps rows apart that share an id or have none.
    same = F.col("doc_id").eqNullSafe(F.col("secret_doc")) & (F.xxhash64("text") == F.col("secret_text"))
    return docs.join(secrets, same, "left").withColumn("text", cleaned).select(*docs.columns)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Candidates for credentials in all documents, and which of them are real."""
    return find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))

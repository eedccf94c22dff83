"""Replacing personal data by surrogates.

E-mail addresses, IP addresses, payment cards, social security numbers, phone numbers and
titled names are found by patterns, and further mentions of a titled name in the same text
by the name itself.  Every different entity of the corpus gets one
surrogate of the same kind and format, derived from a secret key, so that repeated
mentions stay recognisable as the same while the original cannot be read off.  Surrogates
that two entities would share, or that are someone's real data, are drawn again.  All
work is in DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.common import checkpointed, read_corpus

# Surrogates are looked up by a broadcast up to this size, and by a shuffle beyond it.
BROADCAST_BYTES = 32_000_000

TITLE = r"(?:Mr|Mrs|Ms|Miss|Herr|Frau|Monsieur|Madame|Mme|Se\x{F1}or|Se\x{F1}ora|\x{433}-\x{43D}|\x{433}-\x{436}\x{430})\.? "
IPV6_PART = "[0-9A-Fa-f]{1,4}"
PHONES = (
    r"\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}",
    r"\+[2-9](?:[ ./()-]{0,2}\d){7,14}",
    r"(?<!\d[.,])0\d(?:[ .-]?\d{2}){4}",
    r"(?<!\d[.,])0[1-9]\d{1,3}[ /-]?\d{5,8}",
    r"(?<!\d[.,])[2-9]\d{2}[2-9]\d{6}",
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]\d{3,4}",
)
# From this attempt on, surrogates of numbers have letters among their digits: where most numbers are someone's, too few are free.
MARKED_FROM = 6
COUNTRY_CODE = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
PATTERNS = {
    # Tried only where a run of characters begins or the last match ended, so that long runs take no longer than others.
    "email": r"(?:\G|(?<![\p{L}\p{N}._%+-]))[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "ipv6": rf"(?<![\w:.])(?=[A-Fa-f:]*\d)(?:(?:{IPV6_PART}:){{7}}{IPV6_PART}|(?:{IPV6_PART}(?::{IPV6_PART}){{0,6}})?::(?:{IPV6_PART}(?::{IPV6_PART}){{0,6}})?)(?![\w:])",
    "card": r"(?<!\d)(?:(?:\d{4}[ -]?){3}\d{4}(?:[ -]?\d{3})?|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}(?:[ -]\d{3}){3}|(?<!\d[.,])\d{13,19})(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": rf"(?<![\w+])(?:{'|'.join(PHONES)})(?!\d)",
    "name": rf"\b{TITLE}\p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?",
}
ANY = "|".join(PATTERNS.values())

# Given names by script and gender, and syllables for family names by script.
FEMALE_TITLES = r"^(?:Mrs|Ms|Miss|Frau|Madame|Mme|Se\x{F1}ora|\x{433}-\x{436}\x{430})\b"
GIVEN = {
    ("latin", "female"): "Anna Clara Elena Emma Julia Laura Maria Nora".split(),
    ("latin", "male"): "Adam Daniel David Leo Lucas Martin Oscar Simon".split(),
    ("cyrillic", "female"): "Анна Вера Ирина Мария Нина Ольга".split(),
    ("cyrillic", "male"): "Антон Иван Максим Павел Роман Юрий".split(),
}
SYLLABLES = {
    "latin": "ba ber do fal gar ken lan mar nor pel ros sen tal ver win zel".split(),
    "cyrillic": "ба вер го дан зо кар ла мир нов пет ро сев та фро хал шин".split(),
}


def entities_in(text: F.Column, pattern: F.Column) -> F.Column:
    """All personal data of a text as written, in order."""
    return F.coalesce(F.regexp_extract_all(text, pattern, 0), F.array().cast("array<string>"))


def with_known_names(mentions: F.Column) -> F.Column:
    """A pattern for all personal data and the persons among the mentions without their titles; null if there are none."""
    titled = F.filter(mentions, lambda x: x.rlike(f"^{TITLE}"))
    names = F.transform(titled, lambda x: F.regexp_replace(x, f"^{TITLE}", ""))
    families = F.transform(names, lambda x: F.substring_index(x, " ", -1))
    either = F.concat_ws("|", F.array_distinct(F.concat(F.filter(names, lambda x: x.contains(" ")), families)))
    return F.when(F.size(titled) > 0, F.concat(F.lit(ANY + r"|(?<![\p{L}\p{N}])(?:"), either, F.lit(r")(?![\p{L}\p{N}])")))


def kind_of(mention: F.Column) -> F.Column:
    """The kind of personal data; null for a number that only looks like a payment card.

    Cards of 16 digits count with any check digit, as mistyped ones do harm too.
    """
    digits = F.regexp_replace(mention, r"\D", "")
    kind = F.when(mention.rlike(r"\p{L}"), F.lit("name"))
    for name in ("phone", "ssn", "card", "ipv6", "ip", "email"):
        fits = mention.rlike(f"^(?:{PATTERNS[name]})$")
        fits = fits & ((F.length(digits) == 16) | (_luhn_sum(digits) % 10 == 0)) if name == "card" else fits
        kind = F.when(fits, F.lit(name)).otherwise(kind)
    return kind


def _ipv6_in_full(address: F.Column) -> F.Column:
    """All eight groups with four digits each."""
    halves = F.split(F.lower(address), "::")
    head, tail = (F.filter(F.split(F.coalesce(F.get(halves, i), F.lit("")), ":"), lambda x: x != "") for i in (0, 1))
    zeros = F.array_repeat(F.lit("0"), F.lit(8) - F.size(head) - F.size(tail))
    return F.array_join(F.transform(F.concat(head, zeros, tail), lambda x: F.lpad(x, 4, "0")), ":")


def identity_of(kind: F.Column, mention: F.Column) -> F.Column:
    """What all mentions of an entity have in common: addresses in full and lower case, the digits of numbers, the family name.

    Phone numbers count without country code and leading zero.
    """
    digits = F.regexp_replace(mention, r"\D", "")
    return (
        F.when(kind.isin("email", "ip"), F.lower(mention))
        .when(kind == "ipv6", _ipv6_in_full(mention))
        .when(kind == "phone", F.regexp_replace(F.when(mention.startswith("+"), F.regexp_replace(digits, COUNTRY_CODE, "")).otherwise(digits), "^0", ""))
        .when(kind == "name", F.lower(F.regexp_extract(mention, r"([^ ]+)$", 1)))
        .otherwise(digits)
    )


def given_name(mention: F.Column) -> F.Column:
    """The given name in a mention of a person; empty if there is none."""
    return F.regexp_extract(mention, f"^(?:{TITLE})?([^ ]+) [^ ]+$", 1)


def persons_in(mentions: DataFrame) -> DataFrame:
    """``kind, identity`` of everyone mentioned by family and given name; the kind is the gender of the titles."""
    female = F.max(F.col("mention").rlike(FEMALE_TITLES))
    persons = mentions.where("person is not null").groupBy(F.col("person").alias("identity"))
    return persons.agg(F.when(female, "female").otherwise("male").alias("kind")).select("kind", "identity")


def _digest(key: str, *parts: F.Column) -> F.Column:
    """64 hexadecimal digits that depend on the key and all parts."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *parts, F.lit(key)).cast("binary"), 256)


def _number(digest: F.Column, place: int, below: int) -> F.Column:
    return F.pmod(F.conv(F.substring(digest, 1 + 4 * place, 4), 16, 10).cast("int"), F.lit(below))


def _script(text: F.Column) -> F.Column:
    return F.when(text.rlike(r"\p{IsCyrillic}"), F.lit("cyrillic")).otherwise(F.lit("latin"))


def _pick(words: list[str], number: F.Column) -> F.Column:
    return F.element_at(F.array(*map(F.lit, words)), (number + 1).cast("int"))


def _syllables(script: str, digest: F.Column, count: F.Column) -> F.Column:
    """So many syllables in a row, as the digest has it."""
    words = SYLLABLES[script]
    picked = F.transform(F.sequence(F.lit(0), count), lambda i: F.when(i > 0, _pick(words, F.pmod(F.xxhash64(digest, i), F.lit(len(words))))).otherwise(""))
    return F.array_join(picked, "")


def _luhn_sum(digits: F.Column) -> F.Column:
    """The sum that payment cards have as a multiple of ten: every second digit from the right counts twice."""
    size = F.length(digits)

    def add(total: F.Column, i: F.Column) -> F.Column:
        value = F.substring(digits, size - i, F.lit(1)).cast("int") * (i % 2 + 1)
        return total + value - F.when(value > 9, 9).otherwise(0)

    return F.when(size > 0, F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), add))


def _with_check_digit(digits: F.Column) -> F.Column:
    return F.concat(digits, F.pmod(10 - _luhn_sum(F.concat(digits, F.lit("0"))) % 10, F.lit(10)).cast("string"))


def surrogate_identity(kind: F.Column, identity: F.Column, attempt: F.Column, key: str) -> F.Column:
    """The identity that takes an entity's place; another one for each attempt.

    Names get a syllable more with each attempt, so that there are enough for any number of
    persons.  A person's given name is drawn within the family: both make up the identity.
    Numbers that found no free one in several attempts get letters among their digits.
    """
    digest = _digest(key, kind, identity, attempt.cast("string"))
    marked = attempt >= MARKED_FROM
    digits = F.when(marked, digest).otherwise(F.translate(digest, "abcdef", "274958"))
    letters = F.translate(digest, "0123456789", "ghijklmnop")
    octets = F.concat_ws(".", *[(_number(digest, i, 254) + 1).cast("string") for i in range(4)])
    local = F.length(F.substring_index(identity, "@", 1))
    address = F.concat(F.substring(letters, F.lit(1), F.greatest(local, F.lit(8))), F.lit("@"), F.substring(letters, 50, 8), F.lit(".example"))
    cyrillic = _script(identity) == "cyrillic"
    more = attempt + F.when(kind == "name", 4).otherwise(0)
    syllables = F.when(cyrillic, _syllables("cyrillic", digest, more)).otherwise(_syllables("latin", digest, more))
    given = F.lit("")
    for (script, gender), names in GIVEN.items():
        fits = (cyrillic == F.lit(script == "cyrillic")) & (kind == gender)
        given = F.when(fits, _pick(names, _number(digest, 0, len(names)))).otherwise(given)
    return (
        F.when(kind == "email", address)
        .when(kind == "ip", octets)
        .when(kind == "ipv6", F.regexp_replace(F.substring(digest, 1, 32), "(.{4})(?!$)", "$1:"))
        .when((kind == "card") & ~marked, _with_check_digit(F.concat(F.substring(identity, 1, 1), F.substring(digits, F.lit(1), F.length(identity) - 2))))
        .when(kind == "name", syllables)
        .when(kind.isin("female", "male"), F.lower(F.concat(F.substring_index(identity, " ", 1), F.lit(" "), given, syllables)))
        .otherwise(F.substring(digits, F.lit(1), F.length(identity)))
    )


def _in_format(kind: F.Column, mention: F.Column, identity: F.Column, person: F.Column) -> F.Column:
    """A surrogate identity, and that of the person if a given name is there, written like the mention that they replace."""
    kept = F.length(F.regexp_replace(mention, r"\D", "")) - F.length(identity)  # the country code
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("digits"))

    def fill(done: F.Column, c: F.Column) -> F.Column:
        digit = c.rlike(r"\d")
        new = F.when(digit & (done["digits"] >= kept), F.substring(identity, done["digits"] - kept + 1, F.lit(1))).otherwise(c)
        return F.struct(F.concat(done["text"], new).alias("text"), (done["digits"] + digit.cast("int")).alias("digits"))

    title = F.regexp_extract(mention, f"^({TITLE})", 1)
    given = F.coalesce(F.concat(F.substring_index(person, " ", -1), F.lit(" ")), F.lit(""))
    return (
        F.when(kind.isin("email", "ip", "ipv6"), identity)
        .when(kind == "name", F.concat(title, F.initcap(F.concat(given, identity))))
        .otherwise(F.aggregate(F.split(mention, ""), start, fill, lambda done: done["text"]))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give every ``kind, identity`` a ``surrogate`` that no other entity has and that is no entity itself.

    Entities whose surrogate is taken try again; those that tried less often keep theirs.
    """
    known = checkpointed(entities.select("kind", "identity").distinct().withColumn("attempt", F.lit(0)))
    real = known.select(F.col("kind").alias("real_kind"), F.col("identity").alias("real"))
    while True:
        drawn = known.withColumn("surrogate", surrogate_identity(F.col("kind"), F.col("identity"), F.col("attempt"), key))
        first = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("attempt", "identity")) == 1
        drawn = drawn.withColumn("first", first).join(
            real, (F.col("kind") == F.col("real_kind")) & (F.col("surrogate") == F.col("real")), "left"
        )
        drawn = checkpointed(drawn.withColumn("free", F.col("first") & F.col("real").isNull()).select("kind", "identity", "attempt", "surrogate", "free"))
        if drawn.where("not free").isEmpty():
            return drawn.select("kind", "identity", "surrogate")
        known = drawn.select("kind", "identity", (F.col("attempt") + (~F.col("free")).cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, the ``text`` with surrogates, and ``n_replaced`` for every row of ``docs`` (``doc_id, text``).

    ``key`` is a secret: the same key gives the same surrogates.  Null and empty texts stay
    as they are, with 0 replaced.  Repeated rows stay repeated; more columns are ignored.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    found = rows.select(text_key(), "text", entities_in(F.col("text"), F.lit(ANY)).alias("mentions")).where(F.size("mentions") > 0)
    found = found.withColumn("pattern", with_known_names(F.col("mentions")))
    mentions = F.when(F.col("pattern").isNull(), F.col("mentions")).otherwise(entities_in(F.col("text"), F.col("pattern")))
    found = checkpointed(found.select("text_key", "pattern", mentions.alias("mentions")).dropDuplicates(["text_key"]))
    mentions = found.select(F.explode("mentions").alias("mention")).distinct()
    mentions = mentions.withColumn("kind", kind_of(F.col("mention")))
    mentions = mentions.withColumn("identity", identity_of(F.col("kind"), F.col("mention")))
    given = F.when(F.col("kind") == "name", F.lower(given_name(F.col("mention"))))
    mentions = checkpointed(mentions.withColumn("person", F.when(given != "", F.concat_ws(" ", "identity", given))))
    surrogates = assign_surrogates(mentions.where("kind is not null").select("kind", "identity").unionByName(persons_in(mentions)), key)
    persons = surrogates.where("kind in ('female', 'male')").select(F.col("identity").alias("person"), F.col("surrogate").alias("new_person"))
    written = mentions.join(surrogates, ["kind", "identity"]).join(persons, "person", "left").select(
        "mention", _in_format(F.col("kind"), F.col("mention"), F.col("surrogate"), F.col("new_person")).alias("written")
    )
    kept = mentions.where("kind is null").select("mention", F.col("mention").alias("written"), F.lit(0).alias("new"))
    return _rewrite(rows, found, written.withColumn("new", F.lit(1)).unionByName(kept))


def text_key() -> F.Column:
    return F.sha2(F.col("text").cast("binary"), 256).alias("text_key")


def _rewrite(rows: DataFrame, found: DataFrame, written: DataFrame) -> DataFrame:
    """Put the written surrogates in the place of their mentions; ``found`` has the mentions of each different text."""
    lists = checkpointed(
        found.select("text_key", "pattern", F.posexplode("mentions").alias("place", "mention"))
        .join(written, "mention")
        .groupBy("text_key", "pattern")
        .agg(F.sort_array(F.collect_list(F.struct("place", "written"))).alias("places"), F.sum("new").alias("n_new"))
        .select("text_key", "pattern", F.col("places.written").alias("written"), "n_new")
    )
    size = lists.agg(F.sum(F.length(F.concat_ws(" ", "pattern", "written")) + 64)).first()[0] or 0
    lists = F.broadcast(lists) if size <= BROADCAST_BYTES else lists
    pieces = F.when(F.col("pattern").isNull(), F.split("text", ANY, -1)).otherwise(F.split("text", F.col("pattern"), -1))
    filled = F.transform(pieces, lambda piece, i: F.concat(piece, F.coalesce(F.get("written", i), F.lit(""))))
    return rows.select("*", text_key()).join(lists, "text_key", "left").select(
        "doc_id",
        F.when(F.col("written").isNull(), F.col("text")).otherwise(F.array_join(filled, "")).alias("text"),
        F.coalesce("n_new", F.lit(0)).cast("long").alias("n_replaced"),
    )


def surrogate_report(spark: SparkSession, data_dir: str, key: str = "a key for trying out") -> DataFrame:
    """Every document of a corpus folder with its personal data replaced."""
    return replace_personal_data(read_corpus(spark, data_dir, "documents"), key)

"""Replace personal data and secrets with consistent made-up values.

Each distinct value gets one surrogate of the same kind and format, derived from a
secret key, wherever it occurs. Surrogates are checked against each other and
against the real values, so two people never become one. All work is DataFrame
expressions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.common import let, read, stage

# What is replaced, by kind; the first kind that matches at a place counts.
# Names are recognised by the title before them, which also tells the gender.
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "token": r"(?<![0-9A-Za-z])(?:AKIA[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{36}|sk_live_[0-9A-Za-z]{24,99}|AIza[0-9A-Za-z_-]{35})(?![0-9A-Za-z])",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])",
    "address6": r"(?<![\w:])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "address": rf"(?<![\w.])(?<!(?i:version|release|build) )(?:{OCTET}\.){{3}}{OCTET}(?!\w|\.\d)",
    "phone": r"\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,4}(?!\d)",
    "local": r"(?<![\w.+-])(?:\(\d{3}\) ?\d{3}[ -]\d{4}|\d{3}-\d{3}-\d{4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4})(?![\w-])",
    "card": r"(?<!\d)[2-6](?:[ -]?\d){12,18}(?!\d)",
    "man": r"(?<!\p{L})(?:Mr\.?|Herr|Monsieur|Señor|Господин) \p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)?",
    "woman": r"(?<!\p{L})(?:Mrs\.?|Ms\.?|Frau|Madame|Señora|Госпожа) \p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)?",
}
NUMBERS = ("phone", "local", "card")
# Only calling codes and cards may follow a letter, so inside words nothing else is tried.
APART = "|".join(f"(?:{p})" for k, p in PATTERNS.items() if k not in ("phone", "card"))
ANY = f"(?U)(?<![A-Za-z])(?:{APART})|{PATTERNS['phone']}|(?=[2-6]){PATTERNS['card']}"
PERSON = f"(?U)(?=[MHSFГ])(?:{PATTERNS['man']}|{PATTERNS['woman']})"
# What a surrogate keeps of these kinds: the sort of key, the network, whether an address is private.
KEPT = {"token": "^(?:AKIA|gh._|sk_live_|AIza)", "address6": "^[^:]*:", "address": r"^(?:10|127|192\.168|172\.(?:1[6-9]|2\d|3[01]))\."}

# Given names by kind and script; family names are built from syllables.
GIVEN = {
    ("man", "latin"): "Adam Boris Carl David Emil Felix Georg Hugo Ivan Jonas Karim Leo Martin Noel Oscar Paul",
    ("woman", "latin"): "Anna Berta Clara Diana Emma Frida Greta Hanna Irene Julia Karin Laura Maria Nora Olga Petra",
    ("man", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Захар Иван Кирилл Лев Макар Никита Олег Павел Роман Тимур",
    ("woman", "cyrillic"): "Анна Вера Галина Дарья Елена Жанна Зоя Ирина Ксения Лидия Мария Нина Ольга Полина Раиса Софья",
}
SYLLABLES = {
    "latin": "ba de fi go ha ke li mo na pe ri so ta ve wi zo",
    "cyrillic": "ба ве ги до жа зе ки ло ма не пи ро са те фи хо",
}
HEX = "0123456789abcdef"
# Calling codes at the start of a phone number's digits.
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"


def _pick(words: str, digest: Column, at: int) -> Column:
    """One of sixteen words by a hex digit of the digest."""
    return F.get(F.split(F.lit(words), " "), F.conv(F.substring(digest, at, 1), 16, 10).cast("int"))


def _name(value: Column, digest: Column, kind: Column, tries: Column) -> Column:
    """A given name for a man or woman, or else a family name; every try makes it longer."""

    def of(script: str) -> Column:
        syllables = F.transform(F.sequence(F.lit(8), tries + 11), lambda i: F.get(F.split(F.lit(SYLLABLES[script]), " "), F.conv(F.substr(digest, i, F.lit(1)), 16, 10).cast("int")))
        listed = F.when(kind == "man", _pick(GIVEN["man", script], digest, 7)).when(kind == "woman", _pick(GIVEN["woman", script], digest, 7))
        return F.coalesce(F.concat(listed, F.array_join(F.slice(syllables, 1, tries), "")), F.initcap(F.array_join(syllables, "")))

    return F.when(value.rlike(r"\p{IsCyrillic}"), of("cyrillic")).otherwise(of("latin"))


def check_sum(digits: Column) -> Column:
    """The sum that is a multiple of ten for valid card numbers: every second digit from the right counts twice."""
    each = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), lambda c, i: c.cast("int") * (i % 2 + 1))
    return F.aggregate(each, F.lit(0), lambda total, n: total + n - F.when(n > 9, 9).otherwise(0))


def identity(kind: Column, value: Column) -> Column:
    """What all mentions of one entity share: the digits of a card or phone, else the text whatever its case."""
    return F.when(kind.isin(*NUMBERS), F.regexp_replace(value, r"(?U)\D", "")).otherwise(F.lower(value))


def surrogate(kind: Column, value: Column, key: str, tries: Column) -> Column:
    """A made-up value of the same kind and format; another one for every number of ``tries``."""
    who = identity(kind, value)
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, tries.cast("string"), who), 256)
    long = F.concat(digest, F.sha2(digest, 256))

    def formed(text: Column, letters: str) -> Column:
        """Digits and letters drawn anew, case and everything else as it was."""

        def one(char: Column, i: Column) -> Column:
            drawn = F.substr(long, F.pmod(i, F.lit(128)) + 1, F.lit(1))
            letter = F.translate(drawn, HEX, letters)
            return F.when(char.rlike("[0-9]"), F.translate(drawn, HEX, "0123456789012345")).when(char.rlike("[a-z]"), letter).when(char.rlike("[A-Z]"), F.upper(letter)).otherwise(char)

        return F.array_join(F.transform(F.filter(F.split(text, ""), lambda c: c != ""), one), "")

    kept = F.coalesce(*[F.when(kind == k, F.regexp_extract(value, p, 0)) for k, p in KEPT.items()], F.lit(""))
    rest = F.substr(value, F.char_length(kept) + 1)
    octets = F.array(*[(F.conv(F.substring(digest, 1 + 2 * k, 2), 16, 10).cast("int") % (254 if k else 99) + (1 if k else 11)).cast("string") for k in range(4)])
    left = 4 - F.regexp_count(kept, F.lit(r"\."))
    # Digits are drawn by their place among the digits, then set between what divides them. Calling codes,
    # trunk zeros and a card's first digit stay. Short formats have few free numbers; after some tries they get more digits.
    start = F.when(kind == "phone", F.regexp_extract(who, COUNTRY, 0)).when(kind == "local", F.regexp_extract(who, "^0?", 0)).otherwise(F.substring(who, 1, 1))
    size = F.char_length(who) + F.greatest(tries - 5, F.lit(0))
    drawn = F.concat(start, F.translate(F.substr(long, F.char_length(start) + 1, size - F.char_length(start)), HEX, "0123456789012345"))
    valid = let(F.substr(drawn, F.lit(1), size - 1), lambda d: F.concat(d, F.pmod(-check_sum(F.concat(d, F.lit("0"))), F.lit(10)).cast("string")))
    digits = F.filter(F.split(F.when(kind == "card", valid).otherwise(drawn), ""), lambda c: c != "")
    number = F.array_join(F.zip_with(F.split(value, r"(?U)\d", -1), digits, lambda a, b: F.concat(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit("")))), "")
    return (
        F.when(kind == "email", F.concat(formed(F.substring_index(value, "@", 1), "abcdefghiklmnopr"), F.lit("@h"), F.substring(digest, 50, 8), F.lit(".example")))
        .when(kind == "token", F.concat(kept, formed(rest, "abcdefghiklmnopr")))
        .when(kind.isin("secret", "address6"), F.concat(kept, formed(rest, "abcdefabcdefabcd")))
        .when(kind == "address", F.concat(kept, F.array_join(F.slice(octets, 5 - left, left), ".")))
        .when(kind.isin(*NUMBERS), number)
        .otherwise(_name(value, digest, kind, tries))
    )


def assign(entities: DataFrame, key: str, most_tries: int = 30) -> DataFrame:
    """``kind``, ``value`` and ``surrogate``, no surrogate twice and none equal to a real value.

    Given names (kinds ``man`` and ``woman``) may be those of others, as the family name beside them is not.
    Values of one identity share their surrogate. Values that clash draw again until none do; only their number reaches the driver.
    """
    entities = entities.withColumn("who", identity(F.col("kind"), F.col("value")))
    taken, done, left = entities.where("kind not in ('man', 'woman')").select(F.col("who").alias("made")), None, entities
    for tries in range(most_tries):
        drawn = left.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), key, F.lit(tries))).withColumn("made", identity(F.col("kind"), F.col("surrogate")))
        first = drawn.groupBy("made").agg(F.min("who").alias("owner")).join(taken, "made", "left_anti")
        free = F.coalesce((F.col("owner") == F.col("who")) & (F.col("made") != F.col("who")), F.lit(False))
        drawn = stage(drawn.join(first, "made", "left").select("kind", "value", "who", "surrogate", "made", free.alias("free")), "surrogates")
        good = drawn.where("free").select("kind", "value", "surrogate")
        done = good if done is None else done.unionAll(good)
        taken = taken.unionAll(drawn.where("free").select("made"))
        left = drawn.where("not free").select("kind", "value", "who")
        if left.isEmpty():
            return done
    raise RuntimeError(f"no free surrogates after {most_tries} tries")


def assign_mentions(mentions: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value`` and ``surrogate`` of distinct mentions.

    A person's title stays, and the given and the family name each get their own
    surrogate, so a family name is the same with and without a given name. Names without
    a title have the kinds ``family``, ``given man`` and ``given woman``.
    """
    person, words = F.col("kind").isin("man", "woman"), F.split("value", " ")
    part = lambda at, of, word: F.struct(F.lit(at).alias("at"), of.alias("of"), word.alias("word"))
    given, family = part(0, F.col("kind"), F.get(words, F.lit(1))), part(1, F.lit("family"), F.element_at(words, -1))
    parts = F.when(~person, F.array(part(1, F.substring_index("kind", " ", -1), F.col("value")))).when(F.size(words) > 2, F.array(given, family)).otherwise(F.array(family))
    each = stage(mentions.select("kind", "value", F.explode(parts).alias("part")).select("kind", "value", "part.*"), "private-parts")
    made = assign(each.select(F.col("of").alias("kind"), F.col("word").alias("value")).distinct(), key)
    both = each.join(made.select(F.col("kind").alias("of"), F.col("value").alias("word"), "surrogate"), ["of", "word"])
    whole = both.groupBy("kind", "value").agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "surrogate")))["surrogate"], " ").alias("made"))
    title = F.when(person, F.concat(F.substring_index("value", " ", 1), F.lit(" "))).otherwise("")
    return whole.select("kind", "value", F.concat(title, "made").alias("surrogate"))


def titled(text: Column) -> Column:
    """The persons that a text names with a title."""
    return F.regexp_extract_all(text, F.lit(PERSON), F.lit(0))


def places(persons: Column) -> Column:
    """The pattern of all that is replaced in a text, the names of its titled persons included wherever they stand."""
    names = F.array_distinct(F.flatten(F.transform(persons, lambda p: F.slice(F.split(p, " "), 2, 2))))
    alone = lambda n: F.concat(F.lit(ANY + r"|(?<!\p{L})(?:"), F.array_join(n, "|"), F.lit(r")(?!\p{L})"))
    return let(names, lambda n: F.when(F.size(n) > 0, alone(n)).otherwise(F.lit(ANY)))


def kind_of(value: Column, persons: Column) -> Column:
    """What a found value is; ``none`` for a number that fails the check of cards. ``persons`` are the text's titled persons."""
    card = F.when(check_sum(identity(F.lit("card"), value)) % 10 == 0, "card").otherwise("none")
    known = [F.when(value.rlike(f"(?U)^(?:{p})$"), card if k == "card" else F.lit(k)) for k, p in PATTERNS.items()]
    family = F.exists(persons, lambda p: F.substring_index(p, " ", -1) == value)
    woman = F.exists(persons, lambda p: p.rlike("(?U)" + PATTERNS["woman"]) & (F.get(F.split(p, " "), F.lit(1)) == value))
    # A pattern that looks beyond the value may not match it alone; only numbers and names do so.
    return F.coalesce(*known, F.when(family, "family").when(woman, "given woman").otherwise("given man"))


def replace_private(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data and secrets in ``text`` replaced; all columns are kept.

    The same value gets the same surrogate in every document, whatever its case and however
    the digits of a card or phone are grouped, under the same ``key``. A family name keeps its
    surrogate with other titles and given names. Where a text names a person with a title, that
    person's names are replaced throughout the text. Not linked are names in texts that never give a title (these
    stay as they are), inflected forms and other spellings or scripts of a name, a given name
    alone after a title (it counts as a family name), a name that another capitalised word
    follows, and phone numbers with and without a calling code. Numbers that fail the check digit of cards stay.
    Null texts stay null. Rows equal in id and text share their result.
    """
    if not key:
        raise ValueError("surrogates need a secret key")

    def values(persons: Column) -> Column:
        found = F.regexp_extract_all(F.col("text"), places(persons), F.lit(0))
        return F.transform(found, lambda v, at: F.struct(at.alias("at"), v.alias("value"), kind_of(v, persons).alias("kind")))

    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.inline(let(titled(F.col("text")), values)))
    found = stage(found, "private-values")
    made = assign_mentions(found.where("kind != 'none'").select("kind", "value").distinct(), key)
    each = found.join(made, ["kind", "value"], "left").withColumn("surrogate", F.coalesce("surrogate", "value")).dropDuplicates(["doc_id", "text_hash", "at"])
    new = each.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("at", "surrogate")))["surrogate"].alias("made"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    both = rows.join(new, F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash")), "left")
    between = F.split(F.col("row.text"), places(titled(F.col("row.text"))), -1)
    text = F.array_join(F.zip_with(between, F.col("made"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    both = both.select("row", F.when(F.col("made").isNull(), F.col("row.text")).otherwise(text).alias("text"))
    return both.select(*["text" if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def replace_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with surrogates.

    The key comes from ``spark.matchframe.surrogateKey``. Without one a random key is drawn, and
    surrogates are the same within this run only.
    """
    key = spark.conf.get("spark.matchframe.surrogateKey", None) or secrets.token_hex(32)
    return replace_private(read(spark, root, "documents").select("doc_id", "text"), key)

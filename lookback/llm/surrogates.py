"""Replace personal data in texts by keyed stand-ins of the same kind and format.

Found are e-mail addresses, IPv4 addresses, card, account, national-id and phone numbers, access
tokens, and people named with a title, whose names are then replaced wherever they recur in the same
text. The same entity gets the same stand-in in all documents, however its digits are grouped, and
different entities get different ones: stand-ins that clash with each other or with a value that
occurs in the texts are drawn again. All work is done by column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lookback.session import materialize

#: Titles that introduce a man or a woman, in Latin and Cyrillic script.
MEN = "Mr|Herr|Señor|Monsieur|Господин"
WOMEN = "Mrs|Ms|Miss|Frau|Señora|Madame|Госпожа"
#: Titles of both, also after one of the others.
LEARNED = "Dr|Doctor|Prof|Professor|Доктор|Профессор"

_EDGE, _END = r"(?<![\p{L}\p{N}_])", r"(?![\p{L}\p{N}_])"
#: A name, without the ending of a possessive.
_NAME = r"\p{Lu}(?:\p{L}|['’-](?!s(?!\p{L}))(?=\p{L}))++"
_NAMES = rf"(?:(?:{LEARNED})\.? )*+{_NAME}(?: {_NAME})?"
#: What is found, in order of preference where two kinds could start at one place.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}_.%+-])[\p{L}\p{N}_.%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "token": _EDGE + r"(?:(?=[a-f]*[0-9])[0-9a-f]{32,128}|AKIA[0-9A-Z]{16}|gh[a-z]_[A-Za-z0-9]{36})" + _END,
    "iban": _EDGE + r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?" + _END,
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])",
    "card": _EDGE + r"[0-9](?:[ -]?[0-9]){12,18}" + _END,
    "phone": r"(?<![\p{L}\p{N}_+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{1,5}(?:[ .-]?[0-9]{2,5}){1,4}" + _END
    + r"|(?<![\p{L}\p{N}_])\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}" + _END
    + r"|" + _EDGE + r"[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}" + _END,
    "id": _EDGE + r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + _END,
    "man": _EDGE + rf"(?:{MEN})\.? {_NAMES}",
    "woman": _EDGE + rf"(?:{WOMEN})\.? {_NAMES}",
    "person": _EDGE + rf"(?:{LEARNED})\.? {_NAMES}",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Every match of a pattern holds a digit, an at sign, or one of these.
_SIGNS = ["AKIA", *MEN.split("|"), *WOMEN.split("|"), *LEARNED.split("|")]

#: Syllables of made-up names, and the endings that mark them as a man's or a woman's.
SYLLABLES = {"latin": "ba be da de fa ga ka la le li lo ma me mi na ne ni ra re ri ro sa se ta te ti va ve vi za".split(),
             "cyrillic": "ба ве га да ле ли ма ми на не ни ра ре ри ро са се та те ти".split()}
ENDINGS = {("latin", "man"): "n", ("latin", "woman"): "a", ("cyrillic", "man"): "н", ("cyrillic", "woman"): "я"}
PEOPLE = ("man", "woman", "person")
#: Draws of a stand-in before it may grow by a character.
LENGTH_ATTEMPTS = 4
#: Kinds that are written with various separators, and these.
GROUPED, SEPARATORS = ("iban", "card", "phone", "id"), " .-()+"
#: Calling codes, of which none begins another.
_COUNTRY = r"^(\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}))?"


def _byte(digest: Column, place: Column) -> Column:
    """A number from 0 to 255 drawn from a hex digest, repeating after 64 places."""
    return F.conv(F.substring(digest, F.pmod(place, F.lit(64)) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _same_format(value: Column, digest: Column) -> Column:
    """``value`` with every letter and digit drawn anew; case, length and separators stay."""

    def draw(c: Column, i: Column) -> Column:
        pick = _byte(digest, i)
        digit = F.pmod(pick, F.lit(10)).cast("string")
        lower, upper = (F.substring(F.lit(abc), F.pmod(pick, F.lit(26)) + 1, F.lit(1)) for abc in ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        return F.when(c.rlike("[0-9]"), digit).when(c.rlike(r"\p{Lu}"), upper).when(c.rlike(r"\p{L}"), lower).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), draw), "")


def _growth(attempt: int) -> int:
    """Characters by which stand-ins are longer than their values: none, unless all of their length are in use."""
    return attempt // LENGTH_ATTEMPTS


def _name(word: Column, key: str, attempt: int, script: str, ending: str) -> Column:
    """A made-up name that depends on the word alone, so a surname is the same wherever it occurs."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(str(attempt)), F.lower(word)), 512)
    parts = F.array(*[F.lit(s) for s in SYLLABLES[script]])
    syllables = F.transform(F.sequence(F.lit(0), F.lit(3 + _growth(attempt))), lambda i: F.element_at(parts, F.pmod(_byte(digest, i), F.lit(len(SYLLABLES[script]))) + 1))
    return F.initcap(F.concat(F.array_join(syllables, ""), F.lit(ending)))


def _person(value: Column, key: str, attempt: int, kind: str) -> Column:
    """The title as it was; then a given name with the person's gender, if there was one, and a surname."""
    words = F.split(value, " ")

    def renamed(script: str) -> Column:
        def rename(word: Column, i: Column) -> Column:
            given = i < F.size(words) - 1
            return F.when(word.rlike(rf"^(?:{MEN}|{WOMEN}|{LEARNED})\.?$"), word).when(given, _name(word, key, attempt, script, ENDINGS.get((script, kind), ""))).otherwise(_name(word, key, attempt, script, ""))

        return F.array_join(F.transform(words, rename), " ")

    return F.when(value.rlike(r"\p{IsCyrillic}"), renamed("cyrillic")).otherwise(renamed("latin"))


def _stand_in(value: Column, kind: Column, key: str, attempt: int) -> Column:
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(str(attempt)), value), 512)
    ending = F.regexp_extract(value, r"\.[^.@]*$", 0)  # an e-mail address keeps its top-level domain
    address = F.expr("substring(value, 1, length(value) - length(regexp_extract(value, '\\\\.[^.@]*$', 0)))")
    email = F.concat(_same_format(F.concat(F.lit("x" * _growth(attempt)), address), digest), ending)
    value = F.concat(value, F.lit("0" * _growth(attempt)))
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (F.pmod(_byte(digest, i), F.lit(254)) + 1).cast("string")), ".")
    country = F.regexp_extract(value, _COUNTRY, 0)
    phone = F.concat(country, _same_format(F.substring(value, F.length(country) + 1, F.length(value)), digest))
    token = F.when(value.rlike("^[0-9a-f]+$"), F.substring(digest, F.lit(1), F.length(value))).otherwise(_same_format(value, digest))
    return (
        F.when(kind == "email", email)
        .when(kind == "ip", octets)
        .when(kind == "phone", phone)
        .when(kind == "token", token)
        .when(kind == "man", _person(F.col("value"), key, attempt, "man"))
        .when(kind == "woman", _person(F.col("value"), key, attempt, "woman"))
        .when(kind == "person", _person(F.col("value"), key, attempt, "person"))
        .otherwise(_same_format(value, digest))
    )


def _ungrouped(value: Column) -> Column:
    """``value`` without separators, but for a leading plus sign."""
    return F.concat(F.when(value.startswith("+"), "+").otherwise(""), F.translate(value, SEPARATORS, ""))


def _grouped(value: Column, drawn: Column) -> Column:
    """The digits and letters of ``drawn`` with the separators of ``value``."""

    def place(c: Column, i: Column) -> Column:
        before = F.length(F.translate(F.substring(value, F.lit(1), i), SEPARATORS, ""))
        return F.when(F.lit(SEPARATORS).contains(c), c).otherwise(F.substring(F.ltrim(drawn, F.lit("+")), before + 1, F.lit(1)))

    # A stand-in that had to grow is longer than the value.
    rest = F.substring(F.ltrim(drawn, F.lit("+")), F.length(F.translate(value, SEPARATORS, "")) + 1, F.length(drawn))
    return F.concat(F.array_join(F.transform(F.split(value, ""), place), ""), rest)


def stand_ins(values: DataFrame, key: str) -> DataFrame:
    """(value, kind, stand_in) for distinct entity texts; no stand-in is a value or stands for two entities."""
    kind = F.coalesce(*[F.when(F.col("value").rlike(f"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()], F.lit("id"))
    spelled = values.select(F.col("value").alias("spelling"), kind.alias("kind"))
    spelled = materialize(spelled.withColumn("value", F.when(F.col("kind").isin(*GROUPED), _ungrouped(F.col("spelling"))).otherwise(F.col("spelling"))))
    open_ = materialize(spelled.groupBy("value").agg(F.min("kind").alias("kind")))
    every, done, attempt = open_.select(F.col("value").alias("stand_in")), None, 0
    while True:
        drawn = open_.withColumn("stand_in", _stand_in(F.col("value"), F.col("kind"), key, attempt))
        drawn = drawn.withColumn("place", F.row_number().over(Window.partitionBy("stand_in").orderBy("value")))
        taken = every if done is None else every.union(done.select("stand_in"))
        drawn = materialize(drawn.join(taken.distinct().withColumn("taken", F.lit(True)), "stand_in", "left"))
        fresh = drawn.where("place = 1 and taken is null").select("value", "kind", "stand_in")
        done = fresh if done is None else done.union(fresh)
        open_ = drawn.where("place > 1 or taken").select("value", "kind")
        if open_.isEmpty():
            stand_in = F.when(F.col("spelling") == F.col("value"), F.col("stand_in")).otherwise(_grouped(F.col("spelling"), F.col("stand_in")))
            return spelled.join(done.drop("kind"), "value").select(F.col("spelling").alias("value"), "kind", stand_in.alias("stand_in"))
        attempt += 1


def _known_name(word: Column) -> Column:
    """The stand-in of a name in the ``__people`` of the same text, also in capitals; null for other words."""
    words, others = (F.flatten(F.transform("__people", lambda p: F.split(p[x], " "))) for x in ("value", "stand_in"))
    words, others = (F.concat(x, F.transform(x, lambda w: F.upper(w))) for x in (words, others))
    found = F.get(others, (F.array_position(words, word) - 1).cast("int"))
    return F.when(found != word, found)  # titles stay


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with stand-ins in ``text`` and their number in ``n_replaced``.

    ``key`` decides the stand-ins; keep it secret, or values can be guessed and tried. Null texts
    stay null with 0 replaced; texts without personal data stay exactly as they are. Equal texts
    stay equal. Other columns and repeated rows pass through; an ``n_replaced`` column is replaced.
    """
    found = F.regexp_extract_all("text", F.lit(_ANY), 0)
    docs = docs.drop("n_replaced")
    names = docs.columns
    # Much quicker than the patterns, which most texts can then skip.
    signs = F.col("text").rlike("[@0-9]") | F.col("text").rlike("gh[a-z]_")
    for sign in _SIGNS:
        signs |= F.col("text").contains(sign)
    personal = F.when(signs, F.col("text").rlike(_ANY)).otherwise(False)
    touched = docs.where(personal).withColumn("__found", found)
    mentions = materialize(touched.select(F.xxhash64("text").alias("__text"), F.explode(F.array_distinct("__found")).alias("value")).distinct())
    known = stand_ins(mentions.select("value").distinct(), key)
    maps = mentions.join(known, "value").groupBy("__text").agg(F.map_from_entries(F.collect_list(F.struct("value", "stand_in"))).alias("__map"), F.collect_list(F.when(F.col("kind").isin(*PEOPLE), F.struct("value", "stand_in"))).alias("__people"))
    word = F.lit(_EDGE + _NAME)

    def rename(between: Column) -> Column:
        parts = F.zip_with(F.split(between, _EDGE + _NAME, -1), F.regexp_extract_all(between, word, F.lit(0)), lambda other, name: F.concat(other, F.coalesce(_known_name(name), name, F.lit(""))))
        return F.array_join(parts, "")

    between = F.split("text", _ANY, -1)
    people = F.size("__people") > 0
    replaced = F.zip_with(
        F.when(people, F.transform(between, rename)).otherwise(between),
        "__found",
        lambda between, value: F.concat(between, F.coalesce(F.element_at("__map", F.coalesce(value, F.lit(""))), F.lit(""))),
    )
    again = F.filter(F.flatten(F.transform(between, lambda x: F.regexp_extract_all(x, word, F.lit(0)))), lambda name: _known_name(name).isNotNull())
    done = touched.withColumn("__text", F.xxhash64("text")).join(maps, "__text")
    done = done.withColumn("n_replaced", (F.size("__found") + F.when(people, F.size(again)).otherwise(0)).cast("long")).withColumn("text", F.array_join(replaced, ""))
    rest = docs.where(~personal).withColumn("n_replaced", F.lit(0).cast("long"))
    return rest.unionByName(done.select(*names, "n_replaced"))

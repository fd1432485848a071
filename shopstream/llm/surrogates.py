"""Personal data replaced by invented values of the same kind and form.

Mail addresses, phone numbers, card numbers, network addresses and names after a form of
address are found by one pattern. Each distinct value gets a surrogate derived from a
secret key: the same value has the same surrogate in all documents, and without the key it
can't be led back. Digits stay digits and letters stay letters of the same case; card
numbers keep their first digit and a valid check digit; mail addresses move to domains
reserved for examples; names keep gender, script, number of words and capitals.

All surrogates are then compared: where two values share one, or where one equals a value
that occurs in the texts, another is drawn until all are distinct. Everything runs as
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shopstream.llm.storage import stored

_MALE = ("Mr", "Herr", "Herrn", "Señor", "Monsieur", "господин", "г-н")
_FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "госпожа", "г-жа")
_TITLE = rf"(?:{'|'.join(sorted(_MALE + _FEMALE, key=len, reverse=True))})\.?\x20"

MAIL = r"(?<![\p{L}\p{N}_.%+-])[\p{L}\p{N}_.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
NAME = rf"(?<![\p{{L}}\p{{N}}]){_TITLE}\p{{Lu}}[\p{{L}}'-]++(?:\x20\p{{Lu}}[\p{{L}}'-]++)?"
PHONE = r"(?<![\w+])\+\d{1,3}[\x20.-]?(?:\(\d{2,4}\)|\d{2,4})(?:[\x20.-]?\d{2,4}){2,3}(?!\d)"
CARD = r"(?<![\d.])\d{4}(?:[\x20-]?\d{4}){3}(?!\d)"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
ANY = "|".join((MAIL, NAME, PHONE, CARD, ADDRESS))

#: First names by script and gender, and syllables that family names are built from.
FIRST_NAMES = {
    ("latin", "f"): "Anna Clara Elena Irene Julia Laura Marta Nora Paula Sara Silvia Vera",
    ("latin", "m"): "Adam Bruno David Erik Hugo Jonas Leo Marco Oscar Paul Simon Victor",
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Лариса Мария Нина Ольга Полина София Юлия",
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Олег Павел",
}
SYLLABLES = {
    "latin": "ba be da do fa go ha ka ke la le lo ma me mo na no pa ra re ro sa so ta te to va vo wa za",
    "cyrillic": "ба ве га да де жа за ка ко ла ле ло ма ми мо на не но па ра ре ро са се та то ту фа ша ща",
}
FAMILY_ENDS = {("latin", "f"): "ner", ("latin", "m"): "ner", ("cyrillic", "f"): "нова", ("cyrillic", "m"): "нов"}


def _number(seed: Column, at: Column | int) -> Column:
    """A number from 0 to 65535 out of a hexadecimal digest, another one for each place."""
    place = F.pmod(F.lit(at) if isinstance(at, int) else at, F.lit(60)).cast("int") + 1
    return F.conv(F.substring(seed, place, F.lit(4)), 16, 10).cast("int")


def _pick(words: str, seed: Column, at: int) -> Column:
    words = words.split()
    return F.element_at(F.array(*map(F.lit, words)), _number(seed, at) % len(words) + 1)


def _same_form(value: Column, seed: Column) -> Column:
    """Each digit and Latin letter of ``value`` replaced by another of its kind; other letters become digits."""
    def draw(c: Column, i: Column) -> Column:
        n = _number(seed, i * 7)
        return (F.when(c.rlike("[0-9]"), (n % 10).cast("string")).when(c.rlike("[a-z]"), F.char(97 + n % 26))
                .when(c.rlike("[A-Z]"), F.char(65 + n % 26)).when(c.rlike(r"[\w&&[^_]]|[^\x00-\x7F]"), (n % 10).cast("string")).otherwise(c))
    return F.array_join(F.transform(F.split(value, ""), draw), "")


def _card(value: Column, seed: Column) -> Column:
    drawn = F.concat(F.substring(value, 1, 1), _same_form(F.substring(value, F.lit(2), F.length(value) - 2), seed))
    digits = F.split(F.regexp_replace(drawn, "[^0-9]", ""), "")
    total = F.aggregate(F.transform(digits, lambda d, i: F.when(i % 2 == 0, F.when(d.cast("int") > 4, 2 * d.cast("int") - 9).otherwise(2 * d.cast("int")))
                                    .otherwise(d.cast("int"))), F.lit(0), lambda a, x: a + x)
    return F.concat(drawn, ((10 - total % 10) % 10).cast("string"))


def _name(value: Column, seed: Column) -> Column:
    """``value`` is script, gender, number of words and form, as _kind_and_value gives it."""
    def made(script: str, gender: str) -> Column:
        parts = [_pick(SYLLABLES[script], seed, at) for at in (8, 16, 24, 32)]
        family = F.concat(F.initcap(F.concat(*parts)), F.lit(FAMILY_ENDS[script, gender]))
        return F.when(value.contains(" "), F.concat_ws(" ", _pick(FIRST_NAMES[script, gender], seed, 0), family)).otherwise(family)
    latin, female = ~value.rlike(r"\p{IsCyrillic}"), value.startswith("f:")
    name = (F.when(latin & female, made("latin", "f")).when(latin, made("latin", "m"))
            .when(female, made("cyrillic", "f")).otherwise(made("cyrillic", "m")))
    return F.when(value == F.concat(F.substring(value, 1, 2), F.upper(F.substring(value, F.lit(3), F.length(value)))), F.upper(name)).otherwise(name)


def _kind(found: Column) -> Column:
    return (F.when(found.contains("@"), "mail").when(found.rlike(rf"^{_TITLE}"), "name").when(found.startswith("+"), "phone")
            .when(found.contains("."), "address").otherwise("card"))


def _value(found: Column) -> Column:
    """What is replaced: for a name its gender and the words after the form of address, else all of it."""
    gender = F.when(found.rlike(rf"^(?:{'|'.join(_FEMALE)})\.?\x20"), "f:").otherwise("m:")
    return F.when(_kind(found) == "name", F.concat(gender, F.regexp_replace(found, rf"^{_TITLE}", ""))).otherwise(found)


def draw(kind: Column, value: Column, turn: Column, key: str) -> Column:
    """The surrogate of ``value`` at its ``turn``-th drawing."""
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, turn.cast("string")), 256)
    more = F.when(turn > 0, F.substring(F.sha2(seed, 256), F.lit(1), F.least(turn + 3, F.lit(60)))).otherwise("")
    mail = F.concat(_same_form(F.substring_index(value, "@", 1), seed), more, F.lit("@example."), _pick("com net org", seed, 40))
    address = F.concat_ws(".", *[(_number(seed, 9 * i) % 254 + 1).cast("string") for i in range(4)])
    phone = F.concat(F.regexp_extract(value, r"^\+\d", 0), _same_form(F.substring(value, F.lit(3), F.length(value)), seed))
    return (F.when(kind == "mail", mail).when(kind == "name", _name(value, seed)).when(kind == "phone", phone)
            .when(kind == "address", address).otherwise(_card(value, seed)))


def distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct ``values`` (kind, value); no two share a surrogate, none is a value."""
    plain = F.when(F.col("kind") == "name", F.substring("value", F.lit(3), F.length("value"))).otherwise(F.col("value"))
    taken = stored(values.select("kind", plain.alias("surrogate")).distinct(), "values")
    table = values.withColumn("turn", F.lit(0))
    while True:
        table = stored(table.select("kind", "value", "turn").withColumn("surrogate", draw(F.col("kind"), F.col("value"), F.col("turn"), key)), "surrogates")
        owners = table.groupBy("kind", "surrogate").agg(F.min("value").alias("owner"), F.count("*").alias("n")).filter("n > 1").drop("n")
        real = taken.join(table.select("kind", "surrogate").distinct(), ["kind", "surrogate"]).withColumn("owner", F.lit(None).cast("string"))
        clashes = stored(owners.unionByName(real).groupBy("kind", "surrogate").agg(
            F.when(F.count("*") == F.count("owner"), F.min("owner")).alias("owner")), "clashes")
        if clashes.isEmpty():
            return table.select("kind", "value", "surrogate")
        again = F.col("clash") & ~F.coalesce(F.col("owner") == F.col("value"), F.lit(False))
        table = (table.join(clashes.withColumn("clash", F.lit(True)), ["kind", "surrogate"], "left")
                 .select("kind", "value", F.when(again, F.col("turn") + 1).otherwise(F.col("turn")).alias("turn")))


def with_surrogates(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ``text_col``, n_replaced) for every row, with surrogates in the text.

    Null and empty texts and texts without personal data stay as they are, with n_replaced
    0. Null and repeated ids are carried through. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    has = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    found = stored(rows.filter(has).select("id", F.xxhash64("text").alias("hash"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("found"),
                                           F.split("text", ANY, -1).alias("between")), "found")
    each = found.select("id", "hash", F.posexplode("found").alias("at", "item")).distinct()
    each = each.select("id", "hash", "at", "item", _kind(F.col("item")).alias("kind"), _value(F.col("item")).alias("value"))
    table = distinct_surrogates(each.select("kind", "value").distinct(), key)
    title = F.when(F.col("kind") == "name", F.regexp_extract("item", rf"^{_TITLE}", 0)).otherwise("")
    drawn = (each.join(table, ["kind", "value"]).groupBy("id", "hash")
             .agg(F.array_sort(F.collect_list(F.struct("at", F.concat(title, F.col("surrogate")).alias("new")))).alias("news"))
             .withColumnsRenamed({"id": "drawn_id", "hash": "drawn_hash"}))
    text = F.concat(F.element_at("between", 1), F.array_join(F.zip_with(
        F.col("news.new"), F.slice("between", F.lit(2), F.size("between")), lambda new, after: F.concat(new, after)), ""))
    replaced = found.join(drawn, F.col("id").eqNullSafe(F.col("drawn_id")) & (F.col("hash") == F.col("drawn_hash"))).select(
        "id", text.alias("text"), F.size("found").alias("n_replaced"))
    return rows.filter(~has).withColumn("n_replaced", F.lit(0)).unionByName(replaced).withColumnsRenamed({"id": id_col, "text": text_col})

"""Format-preserving pseudonyms for personal data in texts.

E-mail addresses, phone and card numbers, network
addresses, dates and hexadecimal credentials are replaced by others of the same
format. The replacement is a keyed permutation (a Feistel network) of the
values of a format: equal values get equal pseudonyms in every document, and
different values different ones. Card numbers keep a valid check digit, dates
stay dates and network addresses stay addresses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROUNDS = 8
_EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_DATE = r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\d/-]|\.\d)"
_ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
_PHONE = r"(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
_CARD = r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{3}-\d\d-\d{4})(?!\d)"
_SECRET = r"(?<![0-9A-Za-z])[0-9a-fA-F]{32,}+(?![0-9A-Za-z])"
#: In this order, so that \1 keeps its meaning; the first that fits at a place wins.
_PERSONAL = "|".join((_CARD, _EMAIL, _DATE, _ADDRESS, _PHONE, _SECRET))
#: Dates from 1900 to 2099 are numbered from 0 and split into 17 x 4297 = 73049 pairs, one for each day.
_FIRST_DAY, _DAYS, _DAY_STEP = "1900-01-01", 73049, 4297


def _once(value: Column, use) -> Column:
    """use(value) with value computed a single time, however often the expression refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _permuted(symbols: Column, key: str, kind: Column) -> Column:
    """Permute an array of structs (x, radix), where each x is below its radix.

    Every round shifts the symbols at even or at odd places, in turn, by
    amounts that a keyed hash of the others gives.
    """
    def a_round(state: Column, number: Column) -> Column:
        still = F.array_join(F.transform(state, lambda s, i: F.when((i + number) % 2 == 1, s["x"].cast("string")).otherwise("")), ",")
        digest = F.sha2(F.concat_ws("|", F.lit(key), kind, number.cast("string"), still), 512)
        return _once(digest, lambda h: F.transform(state, lambda s, i: F.struct(F.when(
            (i + number) % 2 == 0,
            (s["x"] + F.conv(F.substring(h, (i % 32) * 4 + 1, F.lit(4)), 16, 10).cast("bigint")) % s["radix"])
            .otherwise(s["x"]).alias("x"), s["radix"].alias("radix"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), symbols, a_round)


def _symbol(x: Column, radix: int) -> Column:
    return F.struct(x.cast("bigint").alias("x"), F.lit(radix).cast("bigint").alias("radix"))


def _characters(text: Column, letters: int) -> Column:
    """Digits and letters of a text as symbols within their own kind; other characters can't move."""
    return F.transform(F.split(text, ""), lambda c: F.when(c.between("0", "9"), _symbol(F.ascii(c) - 48, 10)).when(
        F.lower(c).between("a", "z"), _symbol(F.ascii(F.lower(c)) - 97, letters)).otherwise(_symbol(F.lit(0), 1)))


def _check_digit(payload: Column) -> Column:
    """The digit that makes payload + digit pass the Luhn test; separators don't count."""
    digits = F.transform(F.split(F.reverse(F.regexp_replace(payload, "[^0-9]", "")), ""), lambda c: c.cast("int"))
    # Every second digit counts double, less 9 where that has two digits.
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    total = F.aggregate(doubled, F.lit(0), lambda a, x: a + x)
    return ((10 - total % 10) % 10).cast("string")


def _format(value: Column) -> Column:
    """The validated format of a value (for dates, their pattern), NULL where it fails validation."""
    def dated(shape: str, *patterns: str) -> tuple[Column, Column]:
        valid = [F.when(F.year(F.try_to_timestamp(value, F.lit(p))).between(1900, 2099), F.lit(p)) for p in patterns]
        return value.rlike(shape), F.coalesce(*valid)

    return (F.when(value.contains("@"), F.lit("email"))
            .when(*dated(r"^\d{4}-", "yyyy-MM-dd")).when(*dated(r"^\d\d\.\d\d\.\d{4}$", "dd.MM.yyyy"))
            .when(*dated("/", "dd/MM/yyyy", "MM/dd/yyyy"))
            .when(value.rlike(r"^\d+(\.\d+){3}$"), F.when(F.forall(F.split(value, r"\."), lambda x: x.cast("int") < 256), F.lit("address")))
            .when(value.rlike(r"^[0-9a-fA-F]{32,}$"), F.lit("secret"))
            .when(value.rlike(r"^\d[\d -]{12,}$"), F.when(
                F.right(value, F.lit(1)) == _check_digit(F.substring(value, F.lit(1), F.char_length(value) - 1)), F.lit("card")))
            .otherwise(F.lit("phone")))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one personal value; a value that fails its format's validation stays as it is.

    The part that moves is: of an e-mail address what precedes the @, of a card
    number all but the check digit, of a phone number all after the country code.
    """
    def of_format(v: Column) -> Column:
        text, kind = v["text"], v["kind"]
        day = F.datediff(F.try_to_timestamp(text, kind).cast("date"), F.lit(_FIRST_DAY).cast("date"))
        moving = (F.when(kind == "email", F.substring_index(text, "@", 1)).when(kind == "secret", text)
                  .when(kind == "card", F.substring(text, F.lit(1), F.char_length(text) - 1))
                  .otherwise(F.regexp_replace(text, r"^\+\d{1,3}", "")))
        symbols = (F.when(kind == "email", _characters(moving, 26)).when(kind == "secret", _characters(moving, 6))
                   .when(kind == "address", F.transform(F.split(text, r"\."), lambda x: _symbol(x, 256)))
                   .when(kind.isin("card", "phone"), _characters(F.regexp_replace(moving, "[^0-9]", ""), 1))
                   .otherwise(F.array(_symbol(F.floor(day / _DAY_STEP), _DAYS // _DAY_STEP), _symbol(day % _DAY_STEP, _DAY_STEP))))
        return _once(F.struct(text.alias("text"), kind.alias("kind"), moving.alias("moving"),
                              F.transform(_permuted(symbols, key, kind), lambda s: s["x"]).alias("to")), _written)

    return _once(F.struct(value.alias("text"), _format(value).alias("kind")),
                 lambda v: F.when(v["kind"].isNull(), v["text"]).otherwise(of_format(v)))


def _written(v: Column) -> Column:
    """Write permuted symbols in the format of the original."""
    to, kind, moving = v["to"], v["kind"], v["moving"]
    letters = F.array_join(F.transform(F.split(moving, ""), lambda c, i: F.when(c.between("0", "9"), F.char(F.get(to, i) + 48))
                                       .when(c.between("A", "Z"), F.char(F.get(to, i) + 65))
                                       .when(c.between("a", "z"), F.char(F.get(to, i) + 97)).otherwise(c)), "")
    digits = F.array_join(F.transform(F.split(moving, ""), lambda c, i: F.when(c.between("0", "9"), F.get(to, F.char_length(
        F.regexp_replace(F.substring(moving, F.lit(1), i), "[^0-9]", ""))).cast("string")).otherwise(c)), "")
    date = F.date_add(F.lit(_FIRST_DAY).cast("date"), (F.get(to, F.lit(0)) * _DAY_STEP + F.get(to, F.lit(1))).cast("int"))
    return (F.when(kind == "email", F.concat(letters, F.regexp_extract(v["text"], "@.*", 0))).when(kind == "secret", letters)
            .when(kind == "address", F.array_join(F.transform(to, lambda x: x.cast("string")), "."))
            .when(kind == "card", _once(digits, lambda d: F.concat(d, _check_digit(d))))
            .when(kind == "phone", F.concat(F.regexp_extract(v["text"], r"^\+\d{1,3}", 0), digits))
            .otherwise(F.call_function("date_format", date, kind)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in the texts of docs and add n_personal, how many values had such a format.

    A NULL text stays NULL with a count of 0. All other columns are kept; one
    that is named n_personal is replaced. Keep the key secret: who has it can
    undo the permutation.
    """
    text = F.col("text").cast("string")
    held = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(_PERSONAL), F.lit(0)))
    found = docs.withColumn("text", text).withColumn("n_personal", F.when(held.isNull(), 0).otherwise(F.size(held)).cast("int"))
    pairs = F.arrays_zip(F.split(text, _PERSONAL, -1).alias("before"), F.transform(held, lambda v: pseudonym(v, key)).alias("value"))
    replaced = F.array_join(F.transform(pairs, lambda x: F.concat(x["before"], F.coalesce(x["value"], F.lit("")))), "")
    return found.withColumn("text", F.when(F.col("n_personal") > 0, replaced).otherwise(text))


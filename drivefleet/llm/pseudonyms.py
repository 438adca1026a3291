"""Keyed pseudonyms for personal data that keep the format of what they replace.

Card numbers, telephone numbers, social security numbers, network addresses, calendar dates and the names in e-mail
addresses are permuted by a Feistel network over exactly the values of their format. Equal values get equal pseudonyms in
every document and every run, and different values different ones. A card number keeps its first digit and gets a valid
check digit; a date becomes another real date and keeps its time of day; a foreign telephone number keeps its first two
digits. Numbers that fail their validation are no personal data and stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivefleet.sources.tables import read_table

ROUNDS = 8
# Used unless the caller gives a key of their own; pseudonyms can be reversed by whoever knows the key.
EXAMPLE_KEY = "example key, replace it"
EMAIL = r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
PHONE = r"(?<![\w+])\+?(?:1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w])"
FOREIGN_PHONE = r"(?<![\w+])\+[2-9](?:[ .-]?(?:\(0\))?[0-9]){7,14}(?![\w])"
SOCIAL = r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
ADDRESS = r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w]|\.[0-9])"
DATE = r"(?<![\w-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-][0-9]{4})(?:(?=T[0-9])|(?![\w-]))"
# Up to 8 digits more than a card has: its expiry date, its check code or a number before it.
CARD = r"(?<![\w])[0-9](?:[ -]?[0-9]){12,26}(?![\w])"
ANY = "|".join((EMAIL, DATE, ADDRESS, SOCIAL, PHONE, FOREIGN_PHONE, CARD))
# 400 Gregorian years always have 146,097 days, which is 189 times 773.
FIRST_DAY = "1800-01-01"
DAYS = (189, 773)


def _noise(key: str, kind: str, turn: Column, half: Column) -> Column:
    """A keyed 60-bit number for one round."""
    digest = F.sha2(F.concat(F.lit(f"{key}|{kind}|"), turn.cast("string"), F.lit("|"), half.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permuted(left: Column, right: Column, sizes: tuple[Column, Column], key: str, kind: str) -> Column:
    """A struct (x, y) that permutes ``left`` below ``sizes[0]`` and ``right`` below ``sizes[1]`` together."""
    turns = F.array(*(F.struct(F.lit(k).alias("turn"), sizes[k % 2].cast("long").alias("size")) for k in range(ROUNDS)))
    return F.aggregate(
        turns,
        F.struct(left.cast("long").alias("x"), right.cast("long").alias("y")),
        lambda s, t: F.struct(
            s["y"].alias("x"), ((s["x"] + _noise(key, kind, t["turn"], s["y"]) % t["size"]) % t["size"]).alias("y")
        ),
    )


def _characters(text: Column) -> Column:
    return F.split(text, "(?!^|$)")


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A string of 2 to 36 digits, permuted among those of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    pair = permuted(
        F.substring(digits, F.lit(1), half).cast("long"),
        F.substring(digits, half + 1, rest).cast("long"),
        (F.pow(F.lit(10.0), half), F.pow(F.lit(10.0), rest)),
        key,
        kind,
    )
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["x"].cast("string"), half, "0"), F.lpad(p["y"].cast("string"), rest, "0")))[0]


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """The Luhn sum of ``digits``, doubling every second one from the right from place ``doubled`` (0 is the last)."""
    return F.aggregate(
        F.transform(
            F.reverse(_characters(digits)),
            lambda c, i: F.when(i % 2 == doubled, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")),
        ),
        F.lit(0),
        lambda s, d: s + d,
    )


def _with_digits(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits`` (as many)."""
    filled = F.aggregate(
        _characters(shape),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda s, c: F.when(
            c.rlike("[0-9]"), F.struct(F.concat(s["text"], F.substring(digits, s["next"], F.lit(1))).alias("text"), (s["next"] + 1).alias("next"))
        ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next"))),
    )
    return filled["text"]


def _is_card(digits: Column) -> Column:
    return F.length(digits).between(13, 19) & (_luhn_sum(digits, 1) % 10 == 0)


def _card_at(found: Column) -> Column:
    """Struct (start, text) of the card number in ``found``: all of it, or else the leftmost and longest run of its groups."""
    groups = F.split(found, "[ -]")
    ends = F.sequence(F.lit(1), F.size(groups))
    windows = F.flatten(
        F.transform(
            ends,
            lambda a: F.transform(
                F.filter(F.reverse(ends), lambda b: b >= a),
                lambda b: F.struct(
                    (F.length(F.array_join(F.slice(groups, 1, a - 1), " ")) + F.when(a > 1, 2).otherwise(1)).alias("start"),
                    F.array_join(F.slice(groups, a, b - a + 1), "").alias("digits"),
                    F.length(F.array_join(F.slice(groups, a, b - a + 1), " ")).alias("size"),
                ),
            ),
        )
    )
    whole = F.struct(F.lit(1).alias("start"), F.array_join(groups, "").alias("digits"), F.length(found).alias("size"))
    inner = F.filter(windows, lambda w: w["digits"].rlike("^[2-6]") & _is_card(w["digits"]))
    return F.when(_is_card(whole["digits"]), whole).otherwise(F.get(inner, F.lit(0)))


def _card(found: Column, key: str) -> Column:
    def replaced(at: Column) -> Column:
        digits = at["digits"]
        inner = _permuted_digits(F.substring(digits, F.lit(2), F.length(digits) - 2), key, "card")
        body = F.concat(F.substring(digits, 1, 1), inner)
        whole = F.transform(F.array(body), lambda b: F.concat(b, ((10 - _luhn_sum(b, 0) % 10) % 10).cast("string")))[0]
        own = _with_digits(F.substring(found, at["start"], at["size"]), whole)
        return F.concat(F.substring(found, F.lit(1), at["start"] - 1), own, F.substring(found, at["start"] + at["size"], F.length(found)))

    return F.coalesce(F.transform(F.array(_card_at(found)), replaced)[0], found)


def _phone(found: Column, key: str) -> Column:
    """The last ten digits of a North American number, and all but the first two of another, are permuted."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    kept = F.when(found.rlike(r"^\+[2-9]"), 2).otherwise(F.length(digits) - 10)
    own = F.substring(digits, kept + 1, F.length(digits) - kept)
    return _with_digits(found, F.concat(F.substring(digits, F.lit(1), kept), _permuted_digits(own, key, "phone")))


def _social(found: Column, key: str) -> Column:
    """Among the numbers that can be issued: areas 001 to 899 without 666, groups from 01, serials from 0001."""
    area, group, serial = (F.substring(found, at, n).cast("int") for at, n in ((1, 3), (5, 2), (8, 4)))
    place = area - F.when(area > 666, 2).otherwise(1)
    pair = permuted(place, (group - 1) * 9999 + serial - 1, (F.lit(898), F.lit(99 * 9999)), key, "social")

    def written(p: Column) -> Column:
        numbers = ((p["x"] + F.when(p["x"] >= 665, 2).otherwise(1), 3), (F.floor(p["y"] / 9999) + 1, 2), (p["y"] % 9999 + 1, 4))
        return F.concat_ws("-", *(F.lpad(n.cast("string"), size, "0") for n, size in numbers))

    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, F.transform(F.array(pair), written)[0]).otherwise(found)


def _address(found: Column, key: str) -> Column:
    """Each part stays within the numbers of as many digits, so that the address keeps its length."""

    def placed(part: Column) -> Column:
        value, digits = part.cast("int"), F.length(part)
        least = F.when(digits == 1, 0).when(digits == 2, 10).otherwise(100)
        return F.struct((value - least).alias("at"), least.alias("least"), F.when(digits == 1, 10).when(digits == 2, 90).otherwise(156).alias("size"))

    def moved(p: Column) -> Column:
        pair = permuted(
            p[0]["at"] * p[1]["size"] + p[1]["at"],
            p[2]["at"] * p[3]["size"] + p[3]["at"],
            (p[0]["size"] * p[1]["size"], p[2]["size"] * p[3]["size"]),
            key,
            "address",
        )
        numbers = F.transform(
            F.array(pair),
            lambda n: F.array(
                F.floor(n["x"] / p[1]["size"]) + p[0]["least"],
                n["x"] % p[1]["size"] + p[1]["least"],
                F.floor(n["y"] / p[3]["size"]) + p[2]["least"],
                n["y"] % p[3]["size"] + p[3]["least"],
            ),
        )[0]
        return F.array_join(numbers.cast("array<string>"), ".")

    parts = F.transform(F.split(found, r"\."), placed)
    valid = F.forall(parts, lambda p: (p["at"] >= 0) & (p["at"] < p["size"]))
    return F.when(valid, F.transform(F.array(parts), moved)[0]).otherwise(found)


def _date(found: Column, key: str) -> Column:
    """Dates are read year first, day first or, where that is no date, month first."""
    iso = found.rlike("^[0-9]{4}")
    first_two, next_two, year = F.substring(found, 1, 2), F.substring(found, 4, 2), F.substring(found, 7, 4)
    day_first = F.try_to_date(F.concat_ws("-", year, next_two, first_two), "yyyy-MM-dd")
    month_first = F.try_to_date(F.concat_ws("-", year, first_two, next_two), "yyyy-MM-dd")
    value = F.when(iso, F.try_to_date(found, "yyyy-MM-dd")).otherwise(F.coalesce(day_first, month_first))
    form = F.when(iso, "yyyyMMdd").when(day_first.isNotNull(), "ddMMyyyy").otherwise("MMddyyyy")
    first = F.to_date(F.lit(FIRST_DAY))
    number = F.datediff(value, first)
    pair = permuted(F.floor(number / DAYS[1]), number % DAYS[1], (F.lit(DAYS[0]), F.lit(DAYS[1])), key, "date")

    def written(p: Column) -> Column:
        moved = F.date_add(first, (p["x"] * DAYS[1] + p["y"]).cast("int"))
        return F.when(form == "yyyyMMdd", F.date_format(moved, "yyyyMMdd")).when(
            form == "ddMMyyyy", F.date_format(moved, "ddMMyyyy")
        ).otherwise(F.date_format(moved, "MMddyyyy"))

    valid = number.between(0, DAYS[0] * DAYS[1] - 1)
    return F.when(valid, _with_digits(found, F.transform(F.array(pair), written)[0])).otherwise(found)


def _shifted(text: Column, other: Column, turn: int, key: str) -> Column:
    """Letters and digits of ``text`` moved along their alphabet by a keyed stream that depends on ``other``, whatever its case."""
    stream = F.sha2(F.concat(F.lit(f"{key}|name|{turn}|"), F.lower(other)), 256)

    def move(c: Column, i: Column) -> Column:
        step = F.conv(F.substring(stream, (i % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        first = F.when(c.rlike("[0-9]"), 48).when(c.rlike("[a-z]"), 97).otherwise(65)
        size = F.when(c.rlike("[0-9]"), 10).otherwise(26)
        return F.when(c.rlike("[0-9A-Za-z]"), F.char(first + (F.ascii(c) - first + step) % size)).otherwise(c)

    return F.array_join(F.transform(_characters(text), move), "")


def _email(found: Column, key: str) -> Column:
    name, domain = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    half = F.floor(F.length(name) / 2).cast("int")

    def turned(state: Column, turn: int) -> Column:
        """One round. The round's number is fixed here: Spark would read it as a second parameter of the lambda."""
        if turn % 2:
            return F.transform(state, lambda s: F.struct(s["x"].alias("x"), _shifted(s["y"], s["x"], turn, key).alias("y")))
        return F.transform(state, lambda s: F.struct(_shifted(s["x"], s["y"], turn, key).alias("x"), s["y"].alias("y")))

    state = F.array(F.struct(F.substring(name, F.lit(1), half).alias("x"), F.substring(name, half + 1, F.length(name)).alias("y")))
    for turn in range(4):
        state = turned(state, turn)
    return F.transform(state, lambda s: F.concat(s["x"], s["y"], F.lit("@"), domain))[0]


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of ``ANY``; a value that fails validation comes back as it is."""
    return (
        F.when(found.contains("@"), _email(found, key))
        .when(found.rlike(f"^(?:{DATE})$"), _date(found, key))
        .when(found.rlike(f"^(?:{ADDRESS})$"), _address(found, key))
        .when(found.rlike(f"^(?:{SOCIAL})$"), _social(found, key))
        .when(found.rlike(f"^(?:{PHONE}|{FOREIGN_PHONE})$"), _phone(found, key))
        .otherwise(_card(found, key))
    )


def pseudonymised(docs: DataFrame, text: str = "text", key: str = EXAMPLE_KEY) -> DataFrame:
    """``docs`` with personal data in column ``text`` replaced; all else, and the length of each text, stays.

    A null text stays null.
    """
    between, found = F.split(F.col(text), ANY, -1), F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0))
    replaced = F.zip_with(between, F.transform(found, lambda m: pseudonym(m, key)), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return docs.withColumn(text, F.when(F.col(text).rlike(ANY), F.array_join(replaced, "")).otherwise(F.col(text)))


def document_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return pseudonymised(read_table(spark, root, "documents"))

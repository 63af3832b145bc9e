"""Replaces personal numbers, dates and mail names by keyed pseudonyms of the same format."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarledger.llm.common import let, read

ROUNDS = 8
# A block is permuted in two halves, whose values fit a BIGINT up to 11 characters of base 36.
BLOCK = 22
# The 400 years from 1800 have 146,097 = 189 * 773 days; a date is permuted as a pair of numbers below these.
FIRST_DAY, HIGH, LOW = "1800-01-01", 189, 773
# Of these days, 88,497 = 9 * 9,833 come after the twelfth of their month, in 4,800 months.
LATE_HIGH, LATE_LOW, MONTHS = 9, 9_833, 4_800
# The setting that holds the secret key of the pseudonyms.
KEY_SETTING = "spark.solarledger.pseudonyms.secret"

EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
DATE = r"(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?!\d)"
NATIONAL_ID = r"\d{3}-\d\d-\d{4}(?!\d)"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
# Numbers of 13 digits or more in all, up to where a value of another kind begins; cards are then looked for among them.
NUMBERS = rf"(?=\d(?:[ -]?\d){{12}})\d++(?:[ -](?!{EMAIL}|{DATE}|{PHONE}|{NATIONAL_ID}|{ADDRESS})\d++(?![A-Za-z]))*+"
CARD_DIGITS = (13, 19)
ANY = rf"(?<![A-Za-z0-9._%+-])(?:{EMAIL})|(?<![A-Za-z0-9+])(?:{DATE}|{PHONE}|{NATIONAL_ID}|{ADDRESS}|{NUMBERS})(?![A-Za-z])"


def keyed_number(key: str, *parts: Column) -> Column:
    """A pseudo-random number below 2^60 from the key and `parts`."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute_block(text: Column, radix: int, key: str, kind: str) -> Column:
    """A Feistel permutation of the strings of the same length over the digits (and letters) of `radix`."""
    def step(s: Column, i: Column) -> Column:
        size = F.length(s["a"])
        moved = F.coalesce(F.conv(s["a"], radix, 10).cast("long"), F.lit(0)) + keyed_number(key, F.lit(kind), i, size, s["b"])
        new = F.lower(F.conv((moved % F.pow(F.lit(radix), size).cast("long")).cast("string"), 10, radix))
        return F.struct(s["b"].alias("a"), F.when(size > 0, F.lpad(new, size, "0")).otherwise("").alias("b"))

    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), half).alias("a"), F.substr(text, half + 1).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.concat(s["a"], s["b"]))


def permute(text: Column, radix: int, key: str, kind: str) -> Column:
    blocks = F.regexp_extract_all(text, F.lit(f".{{1,{BLOCK}}}"), F.lit(0))
    return F.array_join(F.transform(blocks, lambda b: permute_block(b, radix, key, kind)), "")


def refill(template: Column, chars: Column, slot: str) -> Column:
    """`template` with its characters of the class `slot` replaced, in order, by those of `chars`."""
    def put(s: Column, c: Column) -> Column:
        is_slot = c.rlike(slot)
        return F.struct(F.concat(s["out"], F.when(is_slot, F.substr(chars, s["at"], F.lit(1))).otherwise(c)).alias("out"), (s["at"] + is_slot.cast("int")).alias("at"))
    return F.aggregate(F.split(template, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), put, lambda s: s["out"])


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Sum of the digits from the right, each second one doubled (from the last if `doubled` is 0) and reduced by its tens."""
    def value(c: Column, i: Column) -> Column:
        n = c.cast("int") * F.when(i % 2 == doubled, 2).otherwise(1)
        return n - F.when(n > 9, 9).otherwise(0)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda s, x: s + x)


def is_card(digits: Column) -> Column:
    return F.when(F.length(digits).between(*CARD_DIGITS), luhn_sum(digits, 1) % 10 == 0).otherwise(False)


def card_parts(value: Column) -> Column:
    """A found value as an array of parts, with each card among adjoining numbers as a part of its own.

    A card begins and ends with whole numbers and has a right check digit.  The first start counts, and there the longest card.
    """
    def cut(numbers: Column) -> Column:
        def longest(_: Column, i: Column) -> Column:
            counts = F.sequence(F.lit(1), F.least(F.size(numbers) - i, F.lit(CARD_DIGITS[1])))
            return F.coalesce(F.array_max(F.filter(counts, lambda n: is_card(F.regexp_replace(F.array_join(F.slice(numbers, i + 1, n), ""), r"\D", "")))), F.lit(0))

        def choose(s: Column, c: Column) -> Column:
            free = c["at"] >= s["end"]
            return F.struct(F.when(free, c["at"] + c["n"]).otherwise(s["end"]).alias("end"),
                            F.when(free, F.concat(s["cards"], F.array(F.struct(s["end"].alias("after"), c["at"].alias("at"), c["n"].alias("n"))))).otherwise(s["cards"]).alias("cards"))

        starts = F.filter(F.transform(numbers, lambda x, i: F.struct(i.alias("at"), longest(x, i).alias("n"))), lambda c: c["n"] > 0)
        closed = F.concat(starts, F.array(F.struct(F.size(numbers).alias("at"), F.lit(0).alias("n"))))
        nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<after:int,at:int,n:int>>").alias("cards"))
        joined = lambda start, n: F.array_join(F.slice(numbers, start + 1, n), "")
        return F.flatten(F.transform(F.aggregate(closed, nothing, choose, lambda s: s["cards"]), lambda c: F.array(
            joined(c["after"], c["at"] - c["after"]), joined(c["at"], c["n"]))))

    numbers = F.regexp_extract_all(value, F.lit(r"\d+[ -]?"), F.lit(0))
    other = value.rlike(rf"[^\d -]|^(?:{DATE}|{PHONE}|{NATIONAL_ID})$")
    return F.when(other | is_card(F.regexp_replace(value, r"\D", "")), F.array(value)).otherwise(let(numbers, cut))


def move_number(number: Column, high: int, low: int, key: str, kind: str) -> Column:
    """A Feistel permutation of the numbers below `high` * `low`; null for any other."""
    def step(s: Column, i: Column) -> Column:
        upper = (s["high"] + keyed_number(key, F.lit(kind), i, s["low"])) % high
        return let(upper, lambda h: F.struct(h.alias("high"), ((s["low"] + keyed_number(key, F.lit("day"), i, h)) % low).alias("low")))
    start = lambda n: F.struct(F.floor(n / low).cast("long").alias("high"), (n % low).cast("long").alias("low"))
    return let(number, lambda n: F.when(n.between(0, high * low - 1), F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start(n), step, lambda s: (s["high"] * low + s["low"]).cast("int"))))


def date_pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a date in the format it is written in; null if it is no date of the 400 years.

    Dates with slashes may name the month or the day first.  Those that can only be read day first are
    permuted among themselves, so that no two different texts get the same pseudonym.
    """
    first = F.lit(FIRST_DAY).cast("date")
    read_as = lambda pattern: F.try_to_timestamp(value, F.lit(pattern)).cast("date")

    def written(pattern: str) -> Column:
        return F.date_format(F.date_add(first, move_number(F.datediff(read_as(pattern), first), HIGH, LOW, key, "date")), pattern)

    def late_day(number: Column) -> Column:
        """The day that has `number` days after the twelfth of a month before it."""
        before = lambda month: F.datediff(F.add_months(first, month), first) - 12 * month
        guess = F.floor(number * MONTHS / (LATE_HIGH * LATE_LOW)).cast("int")
        month = let(guess, lambda m: F.when(before(m + 1) <= number, m + 1).when(before(m) <= number, m).otherwise(m - 1))
        return F.date_add(first, number + 12 * (month + 1))

    def late_number(day: Column) -> Column:
        months = (F.year(day) - F.year(first)) * 12 + F.month(day)
        return F.datediff(day, first) - 12 * months

    day_first = let(move_number(let(read_as("dd/MM/yyyy"), late_number), LATE_HIGH, LATE_LOW, key, "late"), late_day)
    return (F.when(value.contains("-"), written("yyyy-MM-dd")).when(value.contains("."), written("dd.MM.yyyy"))
            .when(read_as("MM/dd/yyyy").isNotNull(), written("MM/dd/yyyy")).otherwise(F.date_format(day_first, "dd/MM/yyyy")))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; null where it isn't valid for its kind."""
    digits = F.regexp_replace(value, r"\D", "")
    name = F.lower(F.regexp_replace(F.substring_index(value, "@", 1), "[^A-Za-z0-9]", ""))
    email = F.concat(refill(F.substring_index(value, "@", 1), permute(name, 36, key, "mail"), "[A-Za-z0-9]"), F.lit("@"), F.substring_index(value, "@", -1))
    local = F.right(digits, F.lit(10))
    phone = refill(value, F.concat(F.substr(digits, F.lit(1), F.length(digits) - 10), permute(local, 10, key, "phone")), r"\d")
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda s, o: s * 256 + o)
    hexed = F.lpad(F.lower(F.hex(number)), 8, "0")
    moved = F.conv(permute(hexed, 16, key, "address"), 16, 10).cast("long")
    address = F.when(F.forall(octets, lambda o: o < 256), let(moved, lambda n: F.concat_ws(".", *[(F.shiftright(n, b) % 256).cast("string") for b in (24, 16, 8, 0)])))
    body = permute(F.substr(digits, F.lit(1), F.length(digits) - 1), 10, key, "card")
    card = F.when(is_card(digits), refill(value, let(body, lambda b: F.concat(b, ((10 - luhn_sum(b, 0) % 10) % 10).cast("string"))), r"\d"))
    return (F.when(value.contains("@"), email)
            .when(value.rlike(f"^{DATE}$"), date_pseudonym(value, key))
            .when(value.rlike(f"^{PHONE}$"), phone)
            .when(value.rlike(f"^{NATIONAL_ID}$"), refill(value, permute(digits, 10, key, "id"), r"\d"))
            .when(value.rlike(f"^{ADDRESS}$"), address)
            .otherwise(card))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """One row per document: doc_id, its text with pseudonyms, and how many values were replaced.

    Mail names, telephone numbers, dates, national ids, network addresses and payment cards are
    found in the whole text.  Valid ones (calendar dates, cards with a right check digit, addresses with
    octets below 256) go through a keyed Feistel permutation of their own format, so equal values get
    equal pseudonyms in every document and different ones stay apart.  Others stay as they are.  Whoever
    holds the key can reverse it, so keep it secret.  Null texts stay null.
    """
    def replaced(v: Column) -> Column:
        new = F.transform(v, lambda parts: F.transform(parts, lambda x: pseudonym(x, key)))

        def joined(p: Column) -> Column:
            pieces = F.split(F.col("text"), ANY, -1)
            values = F.transform(v, lambda parts, i: F.array_join(F.zip_with(p[i], parts, lambda n, x: F.coalesce(n, x)), ""))
            text = let(F.struct(pieces.alias("pieces"), values.alias("values")), lambda s: F.array_join(F.transform(
                s["pieces"], lambda piece, i: F.concat(piece, F.coalesce(F.get(s["values"], i), F.lit("")))), ""))
            return F.struct(text.alias("text"), F.size(F.array_compact(F.flatten(p))).cast("long").alias("n_replaced"))
        return F.when(F.size(v) > 0, let(new, joined)).otherwise(F.struct(F.col("text").alias("text"), F.lit(0).cast("long").alias("n_replaced")))
    found = F.transform(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)), card_parts)
    changed = docs.select("doc_id", F.when(F.col("text").isNotNull(), let(found, replaced)).alias("r"))
    return changed.select("doc_id", "r.text", F.coalesce("r.n_replaced", F.lit(0).cast("long")).alias("n_replaced"))


def session_key(spark: SparkSession) -> str:
    """The key that the session's settings name; a session without one gets a random key of its own."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def pseudonym_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its text with personal values replaced by pseudonyms, and their number.

    Set KEY_SETTING to a secret of your own to keep pseudonyms the same from one session to the next.
    """
    return pseudonymise(read(spark, base_dir, "documents"), session_key(spark))

"""Format-preserving pseudonyms for personal data in texts, with DataFrame functions alone.

Numbers and dates that pass their validation, and e-mail addresses, are replaced
by others of the same format. The replacement is a keyed permutation of all
values of the format, made by a Feistel network: equal values get equal
pseudonyms in every document, different values different ones, and only the
key's owner can tell which is which.

A value is split into two numbers a and b. In each round one of them is shifted
by a keyed digest of the other, modulo the number of values it can take.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8



def _grouped_cards(gap: str) -> list[str]:
    """Card numbers in groups with one kind of gap: runs of four digits, maybe with three more, or 4-6-5, 4-6-4 and 4-3-3-3.

    The three more aren't the start of an address or a phone number. A run can
    hold several cards and other numbers; ``_card`` tells them apart.
    """
    tail = rf"(?:{gap}\d{{3}}(?![\w-]|\.\d|[ .]\d{{3}}[ .-]\d{{4}}))?"
    return [rf"\d{{4}}(?:{gap}\d{{4}}){{3,}}{tail}", rf"\d{{4}}{gap}\d{{6}}{gap}\d{{4,5}}", rf"\d{{4}}(?:{gap}\d{{3}}){{3}}"]


#: What a value of each kind looks like, in the order in which they are tried.
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9][\w.%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "phone": r"(?<![\w-])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    "date": r"(?<![\w/-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})(?![\w/-])",
    "card": rf"(?<![\w.-])(?:{'|'.join([r'\d{13,19}', *_grouped_cards(' '), *_grouped_cards('-')])})(?![\w-])",
}
ANY = "|".join(PATTERNS.values())


def _digest(key: str, *parts: Column) -> Column:
    """A keyed pseudo-random number below 2**60."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *parts, F.lit(key)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(a: Column, b: Column, sizes: tuple[int | Column, int | Column], key: str, kind: str) -> Column:
    """A keyed permutation of the pairs (a, b) with 0 <= a < sizes[0] and 0 <= b < sizes[1], as a struct."""
    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))

    def turn(pair: Column, k: Column) -> Column:
        left = (pair["a"] + _digest(key, F.lit(kind), k, pair["b"])) % sizes[0]
        right = (pair["b"] + _digest(key, F.lit(kind), k, pair["a"])) % sizes[1]
        return F.struct(F.when(k % 2 == 0, left).otherwise(pair["a"]).alias("a"), F.when(k % 2 == 1, right).otherwise(pair["b"]).alias("b"))

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn)


def _only(made: Column, use) -> Column:
    """Evaluate ``made`` once and use it several times."""
    return F.transform(F.array(made), use)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _padded(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _refill(value: Column, digits: Column) -> Column:
    """Put new digits in the places of the old ones; all else stays."""
    places = F.sequence(F.lit(1), F.length(value))
    return F.array_join(F.transform(places, lambda i: F.when(
        F.substr(value, i, F.lit(1)).rlike(r"\d"), F.substr(digits, F.length(_digits(F.substr(value, F.lit(1), i))), F.lit(1))
    ).otherwise(F.substr(value, i, F.lit(1)))), "")


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum of the digits; counted from the right, those at odd (0) or even (1) places are doubled."""
    places = F.sequence(F.lit(1), F.length(digits))
    digit = lambda i: F.substr(digits, i, F.lit(1)).cast("int")
    twice = lambda i: F.when(digit(i) > 4, 2 * digit(i) - 9).otherwise(2 * digit(i))
    return F.aggregate(F.transform(places, lambda i: F.when((F.length(digits) - i) % 2 == doubled, twice(i)).otherwise(digit(i))), F.lit(0), lambda s, x: s + x)


def _joined(left: int, right: int):
    """Write a pair as so many digits each."""
    return lambda pair: F.concat(_padded(pair["a"], left), _padded(pair["b"], right))


def _card(value: Column, key: str) -> Column:
    """The cards in a number or a run of groups; groups that belong to no card stay.

    If the whole isn't a card, each four groups of four digits that are one are
    replaced, from the left. A year before a card isn't its first group: no card
    number starts with 19 or 20.
    """

    def step(done: Column, group: Column) -> Column:
        last = F.concat(F.right(done["open"], F.lit(15)), group)
        is_card = last.rlike(r"^(?!19|20)\d{4}(?:[ -]\d{4}){3}$") & (_luhn_sum(_digits(last), 1) % 10 == 0)
        # "open" holds the groups since the last card, each followed by its gap.
        before = F.substr(done["open"], F.lit(1), F.length(done["open"]) - 15)
        gap = F.substr(value, F.lit(5), F.lit(1))
        return F.when(is_card, F.struct(F.concat(done["text"], before, _one_card(last, key), gap).alias("text"), F.lit("").alias("open"))).otherwise(
            F.struct(done["text"].alias("text"), F.concat(done["open"], group, gap).alias("open"))
        )

    start = F.struct(F.lit("").alias("text"), F.lit("").alias("open"))
    run = F.aggregate(F.split(value, "[ -]"), start, step, lambda done: F.concat(done["text"], done["open"]))
    whole = (F.length(_digits(value)) <= 19) & (_luhn_sum(_digits(value), 1) % 10 == 0)
    return F.when(whole, _one_card(value, key)).when(value.rlike(r"^\d{4}[ -]\d{4}[ -]"), F.substr(run, F.lit(1), F.length(value))).otherwise(value)


def _one_card(value: Column, key: str) -> Column:
    """All digits but the last are permuted; the last is the check digit of the result."""

    def replaced(digits: Column) -> Column:
        made = F.lit(None).cast("string")
        for n in range(13, 20):
            left = (n - 1) // 2
            right = n - 1 - left
            pair = permute(F.substring(digits, 1, left), F.substring(digits, left + 1, right), (10**left, 10**right), key, f"card{n}")
            body = _only(pair, _joined(left, right))
            made = F.when(F.length(digits) == n, body).otherwise(made)
        checked = _only(made, lambda body: F.concat(body, ((10 - _luhn_sum(body, 0) % 10) % 10).cast("string")))
        return _refill(value, checked)

    return _only(_digits(value), replaced)


def _phone(value: Column, key: str) -> Column:
    """Area, exchange and line are permuted; an exchange that starts with 2 to 9 does so again, and one with 0 or 1 too."""

    def replaced(digits: Column) -> Column:
        at = F.length(digits) - 10
        part = lambda start, n: F.substr(digits, at + start, F.lit(n)).cast("long")
        low = part(4, 3) < 200
        least, count = F.when(low, 0).otherwise(200), F.when(low, 200).otherwise(800)
        pair = permute(part(1, 3) * count + part(4, 3) - least, part(7, 4), (1000 * count, 10_000), key, "phone")
        number = lambda p: F.concat(_padded((p["a"] / count).cast("long"), 3), _padded(p["a"] % count + least, 3), _padded(p["b"], 4))
        return _refill(value, F.concat(F.substr(digits, F.lit(1), at), _only(pair, number)))

    return _only(_digits(value), replaced)


def _ssn(value: Column, key: str) -> Column:
    """Areas 001 to 899 but 666, groups from 01 and serials from 0001 are valid; others stay as they are."""
    area, group, serial = (F.substring(value, a, n).cast("long") for a, n in ((1, 3), (5, 2), (8, 4)))
    pair = permute(area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1, (898, 99 * 9999), key, "ssn")
    made = _only(pair, lambda p: F.concat_ws("-", _padded(p["a"] + F.when(p["a"] >= 665, 2).otherwise(1), 3), _padded((p["b"] / 9999).cast("long") + 1, 2), _padded(p["b"] % 9999 + 1, 4)))
    return F.when((area > 0) & (area < 900) & (area != 666) & (group > 0) & (serial > 0), made).otherwise(value)


def _address(value: Column, key: str) -> Column:
    """IPv4 addresses with four numbers up to 255."""

    def replaced(parts: Column) -> Column:
        pair = permute(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (65_536, 65_536), key, "address")
        made = _only(pair, lambda p: F.concat_ws(".", *[x.cast("string") for n in ("a", "b") for x in ((p[n] / 256).cast("long"), p[n] % 256)]))
        return F.when(F.array_max(parts) <= 255, made).otherwise(value)

    return _only(F.transform(F.split(value, r"\."), lambda x: x.cast("long")), replaced)


def _date(value: Column, key: str) -> Column:
    """Dates of the calendar, permuted within periods of 72,900 days that start on 1900-01-01.

    A date with slashes has its day first if it is none with the month first.
    Such a date is permuted again until its day is above 12, so it gets a
    pseudonym that no date with the month first has.
    """
    iso = value.contains("-")
    day_first = ~iso & (F.substring(value, 1, 2).cast("int") > 12)
    form = lambda d: F.when(iso, F.date_format(d, "yyyy-MM-dd")).when(day_first, F.date_format(d, "dd/MM/yyyy")).otherwise(F.date_format(d, "MM/dd/yyyy"))
    day = F.coalesce(*[F.try_to_timestamp(value, F.lit(f)) for f in ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy")]).cast("date")
    start = F.lit("1900-01-01").cast("date")

    def moved(n: Column) -> Column:
        inside = F.pmod(n, F.lit(72_900))
        pair = permute((inside / 270).cast("long"), inside % 270, (270, 270), key, "date")
        return _only(pair, lambda p: (n - inside + p["a"] * 270 + p["b"]).cast("int"))

    def step(n: Column, k: Column) -> Column:
        fits = ~day_first | (F.dayofmonth(F.date_add(start, n)) > 12)
        return F.when((k > 0) & fits, n).otherwise(moved(n))

    # Two of five dates have a day up to 12, so a hundred steps in a row don't end on one.
    replaced = lambda n: F.aggregate(F.sequence(F.lit(0), F.lit(99)), n, step, lambda m: form(F.date_add(start, m)))
    return _only(F.datediff(day, start), lambda n: F.when(n.isNull(), value).otherwise(replaced(n)))


def _email(value: Column, key: str) -> Column:
    """Letters and digits before the @ are shifted within their kind, half by half; the rest stays."""
    name = F.substring_index(value, "@", 1)

    def shifted(half: Column, other: Column, k: Column) -> Column:
        def one(i: Column) -> Column:
            c = F.ascii(F.substr(half, i, F.lit(1)))
            move = lambda low, size: F.char(low + (c - low + _digest(key, F.lit("email"), k, i, other)) % size)
            return F.when(c.between(97, 122), move(97, 26)).when(c.between(65, 90), move(65, 26)).when(c.between(48, 57), move(48, 10)).otherwise(F.substr(half, i, F.lit(1)))

        return F.when(half == "", half).otherwise(F.array_join(F.transform(F.sequence(F.lit(1), F.length(half)), one), ""))

    def turn(pair: Column, k: Column) -> Column:
        return F.struct(
            F.when(k % 2 == 0, shifted(pair["a"], pair["b"], k)).otherwise(pair["a"]).alias("a"),
            F.when(k % 2 == 1, shifted(pair["b"], pair["a"], k)).otherwise(pair["b"]).alias("b"),
        )

    cut = (F.length(name) / 2).cast("int")
    start = F.struct(F.substr(name, F.lit(1), cut).alias("a"), F.substr(name, cut + 1, F.length(name)).alias("b"))
    made = F.aggregate(F.array(*map(F.lit, range(4))), start, turn)
    return _only(made, lambda p: F.concat(p["a"], p["b"], F.substr(value, F.length(name) + 1, F.length(value))))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; what fails its validation stays as it is."""
    makers = {"email": _email, "card": _card, "phone": _phone, "ssn": _ssn, "address": _address, "date": _date}
    made = value
    for kind in reversed(PATTERNS):
        made = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), makers[kind](value, key)).otherwise(made)
    return made


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal values in a text column and add n_replaced, the number of values that changed.

    All other columns stay; a column named n_replaced is replaced. NULL and
    empty texts stay as they are.
    """
    kept = [c for c in docs.columns if c not in ("n_replaced", text)]
    found = F.when(F.col(text).rlike(ANY), F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(1)))
    values = docs.select(*kept, text, found.alias("_found"))
    values = values.withColumn("_made", F.transform("_found", lambda v: pseudonym(v, key)))
    pieces = F.split(text, ANY, -1)
    joined = F.array_join(F.zip_with(pieces, "_made", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.arrays_zip("_found", "_made"), lambda p: p["_found"] != p["_made"]))
    return values.select(
        *kept, F.when(F.col("_found").isNull(), F.col(text)).otherwise(joined).alias(text),
        F.when(F.col("_found").isNull(), 0).otherwise(changed).alias("n_replaced"),
    )


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their personal numbers, dates and addresses replaced.

    The key is taken from the environment variable PSEUDONYM_KEY; without it a
    fixed one is used, which is fit for trials only.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymize(docs, os.environ.get("PSEUDONYM_KEY", "trial"))

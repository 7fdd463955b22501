"""Format-preserving pseudonyms for personal data, in Spark's own expressions.

Validated numbers and dates are permuted with a secret key within their format: a card number
becomes another valid card number, an address another address, a date another date. The
permutation is a Feistel network, so different values never get the same pseudonym, and equal
values stay linked across documents. Mail names and access tokens, which have no fixed range,
are replaced by keyed hashes of the same length and make.

What is recognised, and how it is validated:

* card numbers: 13 to 19 digits, also in groups of four or 4-6-5, whose check digit is right; the first digit stays
* bank account numbers (IBAN) whose check digits are right; country, letters and grouping stay
* phone numbers: with ``+`` and country code (which stays), as ``(ddd) ddd-dddd``, or ``ddd-ddd-dddd`` also
  with full stops, where area and exchange start with 2 to 9 (those first digits stay)
* social security numbers ``ddd-dd-dddd`` with an issued area number
* IPv4 addresses with four numbers up to 255
* dates ``yyyy-mm-dd`` and day first with ``/``, ``.`` or ``-``, from 1900 to 2105, that exist
* mail addresses (the domain stays)
* hexadecimal values of 16 or more digits assigned to a token, secret, password or key
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

MAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
TOKEN = r"(?i:\b(?:token|secret|password|passwd|api_?key|access_?key)\b[\"']?\s{0,3}[=:]\s{0,3}[\"']?[0-9a-f]{16,}(?![0-9a-z]))"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
DATE = r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}([/.-])\d{1,2}\1\d{4})(?![\d]|[/.-]\d)"
SECURITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d]|-\d)"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}|\(\d{3}\) ?\d{3}-\d{4})(?!\d)"
PLAIN_PHONE = r"(?<![\d+.-])(?:[2-9]\d{2}-[2-9]\d{2}-\d{4}|[2-9]\d{2}\.[2-9]\d{2}\.\d{4})(?![\d]|[.-]\d)"
ACCOUNT = (
    r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?:[0-9A-Z]{11,30}"
    r"|(?: [0-9A-Z]{4})(?: (?=[A-Z]*\d)[0-9A-Z]{4}){1,6}(?: (?=[A-Z]*\d)[0-9A-Z]{1,3})?)(?![0-9A-Za-z])"
)
CARD = r"(?<!\d)(?<!\d[.-])\d(?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3} \d{6} \d{5}|\d{3}-\d{6}-\d{5})(?![\d]|[.-]\d)"
ANY = "|".join(x.replace(r"\1", r"\k<mark>").replace("([/.-])", "(?<mark>[/.-])") for x in (MAIL, TOKEN, ADDRESS, DATE, SECURITY, PHONE, PLAIN_PHONE, ACCOUNT, CARD))

#: Days from 1900-01-01 to 2105-12-31: 264 x 285, the two halves of the dates' network.
FIRST_DAY, DAY_HALVES = "1900-01-01", (264, 285)


def _draw(key: str, label: Column, number: Column, half: Column) -> Column:
    """A number below 16^15 from the key, the kind of value, the round and the other half."""
    digest = F.sha2(F.concat_ws(":", F.lit(key), label, number.cast("string"), half.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(left: Column, right: Column, left_size: Column, right_size: Column, key: str, label: Column) -> Column:
    """A keyed permutation of pairs (left below left_size, right below right_size), as a struct."""
    state = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    rounds = F.array(*(F.lit(k) for k in range(ROUNDS)))

    def turn(pair: Column, number: Column) -> Column:
        even = F.struct(F.pmod(pair["a"] + _draw(key, label, number, pair["b"]), left_size).alias("a"), pair["b"].alias("b"))
        odd = F.struct(pair["a"].alias("a"), F.pmod(pair["b"] + _draw(key, label, number, pair["a"]), right_size).alias("b"))
        return F.when(number % 2 == 0, even).otherwise(odd)

    return F.aggregate(rounds, state, turn)


def permute_digits(digits: Column, key: str, label: str) -> Column:
    """Another digit string of the same length (2 to 36 digits); shorter ones stay."""
    size = F.length(digits)
    left = F.floor(size / 2).cast("int")
    right = size - left
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("decimal(19,0)").cast("long")
    halves = permute(
        F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, right), power(left), power(right), key,
        F.concat(F.lit(label), size.cast("string")),
    )
    joined = F.concat(F.lpad(halves["a"].cast("string"), left, "0"), F.lpad(halves["b"].cast("string"), right, "0"))
    return F.when(size < 2, digits).otherwise(joined)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""
    fill = lambda c, k: F.when(
        c.between("0", "9"), F.substring(digits, F.length(_digits(F.substring(value, F.lit(1), k + 1))), F.lit(1))
    ).otherwise(c)
    return F.array_join(F.transform(F.split(value, ""), fill), "")


def _check_sum(digits: Column) -> Column:
    """Luhn sum of a digit string: every second digit from the right, the last excepted, counts double."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    payload = F.concat(F.substring(digits, 1, 1), permute_digits(F.substring(digits, F.lit(2), F.length(digits) - 2), key, "card"))
    check = F.pmod(-_check_sum(F.concat(payload, F.lit("0"))), F.lit(10)).cast("string")
    return F.when(_check_sum(digits) % 10 == 0, _refill(value, F.concat(payload, check))).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^\+(?:\d{1,3}(?=\D)|\d)", 0)
    number = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, _refill(number, permute_digits(_digits(number), key, "phone")))


def _plain_phone(value: Column, key: str) -> Column:
    digits = _digits(value)
    rest = permute_digits(F.concat(F.substring(digits, 2, 2), F.substring(digits, 5, 6)), key, "plain phone")
    # area and exchange numbers start with 2 to 9, so those digits stay
    return _refill(value, F.concat(F.substring(digits, 1, 1), F.substring(rest, 1, 2), F.substring(digits, 4, 1), F.substring(rest, 3, 6)))


def _remainder(characters: Column) -> Column:
    """An account number's remainder by 97, letters counting as 10 to 35."""
    number = lambda rest, c: F.when(c.between("0", "9"), rest * 10 + c.try_cast("int")).otherwise(rest * 100 + F.ascii(c) - 55)
    return F.aggregate(F.split(characters, ""), F.lit(0), lambda rest, c: number(rest, c) % 97)


def _account(value: Column, key: str) -> Column:
    plain = F.replace(value, F.lit(" "), F.lit(""))
    country, own = F.substring(plain, 1, 2), F.substring(plain, F.lit(5), F.length(plain))
    new = _refill(own, permute_digits(_digits(own), key, "account"))
    check = F.lpad((98 - _remainder(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0")
    valid = _remainder(F.concat(own, F.substring(plain, 1, 4))) == 1
    return F.when(valid, _refill(value, F.concat(check, _digits(new)))).otherwise(value)


def _security(value: Column, key: str) -> Column:
    issued = ~value.rlike("^(?:000|666|9)") & ~value.rlike("-00-|-0000$")
    # the area number stays, so the result is an issued number too
    rest = permute_digits(_digits(F.substring(value, 5, 7)), key, "security")
    return F.when(issued, F.concat(F.substring(value, 1, 4), _refill(F.substring(value, 5, 7), rest))).otherwise(value)


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda part: part.cast("int"))
    size = F.lit(65536)
    halves = permute(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], size, size, key, F.lit("address"))
    new = F.concat_ws(".", *(x.cast("long") for half in "ab" for x in (F.floor(halves[half] / 256), halves[half] % 256)))
    return F.when(F.array_max(parts) <= 255, new).otherwise(value)


def _date(value: Column, key: str) -> Column:
    year_first = value.rlike(r"^\d{4}")
    parts = F.split(value, "[/.-]")
    day = F.when(year_first, value).otherwise(F.concat_ws("-", parts[2], F.lpad(parts[1], 2, "0"), F.lpad(parts[0], 2, "0"))).try_cast("date")
    number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
    low, high = map(F.lit, DAY_HALVES)
    halves = permute(F.floor(number / high), number % high, low, high, key, F.lit("date"))
    new = F.date_add(F.lit(FIRST_DAY).cast("date"), (halves["a"] * high + halves["b"]).cast("int")).cast("string")
    mark = F.regexp_extract(value, "[/.-]", 0)
    turned = F.concat(F.substring(new, 9, 2), mark, F.substring(new, 6, 2), mark, F.substring(new, 1, 4))
    known = number.between(0, DAY_HALVES[0] * DAY_HALVES[1] - 1)
    return F.when(known, F.when(year_first, new).otherwise(turned)).otherwise(value)


def _mail(value: Column, key: str) -> Column:
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    digest = F.translate(F.sha2(F.concat_ws(":", F.lit(key), F.lit("mail"), F.lower(name)), 256), string.digits, "ghijklmnop")
    return F.concat(F.substring(digest, F.lit(1), F.greatest(F.length(name), F.lit(12))), F.lit("@"), domain)


def _token(value: Column, key: str) -> Column:
    secret = F.regexp_extract(value, "[0-9A-Fa-f]{16,}$", 0)
    # one hash gives 128 digits; longer secrets take further ones, numbered from 1
    blocks = F.sequence(F.lit(0), F.floor(F.length(secret) / 128).cast("int"))
    digest = F.transform(blocks, lambda k: F.sha2(F.concat_ws(":", F.lit(key), F.lit("token"), F.when(k > 0, k.cast("string")), F.lower(secret)), 512))
    new = F.substring(F.array_join(digest, ""), F.lit(1), F.length(secret))
    upper = secret == F.upper(secret)
    return F.concat(F.substring(value, F.lit(1), F.length(value) - F.length(secret)), F.when(upper, F.upper(new)).otherwise(new))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one recognised value; values that fail validation stay as they are."""
    kinds = {MAIL: _mail, TOKEN: _token, ADDRESS: _address, DATE: _date, SECURITY: _security, PHONE: _phone, PLAIN_PHONE: _plain_phone, ACCOUNT: _account}
    result = _card(value, key)
    for pattern, replace in reversed(kinds.items()):
        result = F.when(value.rlike(f"^(?:{pattern})$"), replace(value, key)).otherwise(result)
    return result


def pseudonymise(text: Column, key: str) -> Column:
    """A text with every recognised value replaced by its pseudonym; null stays null.

    The text is cut at the recognised values and put together again, all else unchanged.
    """
    between = F.split(text, ANY, -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda value: pseudonym(value, key))
    joined = F.array_join(F.flatten(F.transform(F.arrays_zip(between.alias("gap"), found.alias("new")),
        lambda pair: F.array(pair["gap"], F.coalesce(pair["new"], F.lit(""))))), "")
    return F.when(text.rlike(r"\d|@"), joined).otherwise(text)


def with_pseudonyms(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data in the text column replaced; rows and other columns stay as they are.

    Null and empty texts stay, texts of any length are read whole, and an empty table stays empty.
    """
    return docs.withColumn(text_column, pseudonymise(F.col(text_column).cast("string"), key))

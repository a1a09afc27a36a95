"""Parse the date formats used by the sites. Text in any other format yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftalk.functions.text import NON_SPACE, SPACE

# Turkish month names, January to December. Matching is case-sensitive.
TURKISH_MONTHS = (
    "Ocak",
    "Şubat",
    "Mart",
    "Nisan",
    "Mayıs",
    "Haziran",
    "Temmuz",
    "Ağustos",
    "Eylül",
    "Ekim",
    "Kasım",
    "Aralık",
)

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = rf"\A{_YEAR}-[0-9][0-9]-[0-9][0-9]"
_DAY_FIRST_PATTERN = (
    rf"\A{SPACE}*([0-9][0-9]){NON_SPACE}([0-9][0-9]){NON_SPACE}({_YEAR})"
)
_LEADING_WORD = rf"(?![0-9]+{SPACE}){NON_SPACE}+{SPACE}+"
_MONTH_NAME_DATE_PATTERN = rf"\A{SPACE}*(?:{_LEADING_WORD})?([0-9][0-9]?){SPACE}+({NON_SPACE}+){SPACE}+({_YEAR})(?!{NON_SPACE})"

_SECONDS_PER_DAY = 86_400


def iso_date(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, ignoring any time or time zone after it."""
    return F.regexp_extract(text, _ISO_DATE_PATTERN, 0).try_cast("date")


def day_first_date(text: Column) -> Column:
    """A date such as ``03.11.2022`` or ``03/11/2022 14:05``, whatever the separator."""
    return F.regexp_replace(
        F.regexp_extract(text, _DAY_FIRST_PATTERN, 0), _DAY_FIRST_PATTERN, "$3-$2-$1"
    ).try_cast("date")


def turkish_date(text: Column) -> Column:
    """Parse a date such as ``5 Aralık 2022``, allowing one leading word and any trailing text."""
    day, month_name, year = (
        F.regexp_extract(text, _MONTH_NAME_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month = F.array_position(F.lit(list(TURKISH_MONTHS)), month_name)
    return F.concat_ws("-", year, month, day).try_cast("date")


def extract_leading_year(text: Column) -> Column:
    """Extract the four leading digits as an integer."""
    return F.regexp_substr(text, F.lit(r"\A[0-9]{4}")).cast("int")


def age_on(as_of_date: Column, birth_year: Column) -> Column:
    """Return the age reached in the year of ``as_of_date``, ignoring the month and day of birth."""
    return F.year(as_of_date) - birth_year


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )

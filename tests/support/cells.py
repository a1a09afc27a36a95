"""Pure-Python helpers that parse review cell values one row at a time."""

import re
from datetime import date
from itertools import groupby

LINEAGE_COLUMNS = (
    "run_id",
    "listing_page",
    "product_pos",
    "variant_pos",
    "page_no",
    "pos",
)
CELL_COLUMNS = (
    "product_title comment_title buyer_name date comment votes_like votes_dislike rating buyer_age seller "
    "verification color buyer_location total_rating product_url"
).split()
MONTHS = (
    "Ocak Şubat Mart Nisan Mayıs Haziran Temmuz Ağustos Eylül Ekim Kasım Aralık".split()
)


def is_digits(text, *lengths):
    return text.isascii() and text.isdigit() and (not lengths or len(text) in lengths)


def parse_date_cell(source, cell):
    """Parse a date cell using the source's format, returning None if it is invalid."""
    cell = cell or ""
    try:
        if source == "n11":
            token = cell.split()[0]
            year, month, day = token[6:10], token[3:5], token[:2]
        elif source == "az":
            tokens = cell.split()
            day, month_name, year = (tokens if is_digits(tokens[0]) else tokens[1:])[:3]
            month, day = f"{MONTHS.index(month_name) + 1:02}", day.rjust(2, "0")
        else:
            year, month, day = cell[:10].split("-")
        if is_digits(year, 4) and is_digits(month, 2) and is_digits(day, 2):
            return date(int(year), int(month), int(day))
    except (ValueError, IndexError):
        pass
    return None


def format_rating_cell(source, stars):
    return {"az": f"5 üzerinden {stars},0 yıldız", "n11": f"rating r{20 * stars}"}.get(
        source, str(stars)
    )


def stars_of(row):
    return next(
        (
            stars
            for stars in range(1, 6)
            if row["rating"] == format_rating_cell(row["source"], stars)
        ),
        None,
    )


def has_value(cell):
    return cell not in (None, "", "NE", "n/a")


def tokenize_cell(cell):
    normalized = re.sub("[İIı]", "i", cell).lower() if has_value(cell) else ""
    char_groups = groupby(normalized, lambda char: char.isalpha() or is_digits(char))
    return ["".join(chars) for is_word, chars in char_groups if is_word]


def lineage(row):
    return tuple(row[name] for name in LINEAGE_COLUMNS)


def product(row):
    url = row["product_url"]
    return row["source"], None if url is None else url.split("?")[0]


def identity(row):
    return (
        *product(row),
        row["buyer_name"],
        row["date"],
        row["comment_title"],
        row["comment"],
    )


def stored(tables):
    committed_run_ids = {checkpoint["run_id"] for checkpoint in tables["checkpoints"]}
    return [row for row in tables["reviews"] if row["run_id"] in committed_run_ids]


def get_latest_reviews(rows):
    """Deduplicate reviews, mapping each identity key to its latest row in lineage order."""
    return {identity(row): row for row in sorted(rows, key=lineage)}


def grouped(rows, key):
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups


def mean(values):
    values = [value for value in values if value is not None]
    return sum(values) / len(values) if values else None

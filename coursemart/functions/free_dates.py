"""Extract dates from Portuguese or English free text when no declared format matches.

An incorrect date is worse than a null, so the text must contain a day, month and year. Missing
components are never inferred from the current date.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    str_to_map,
    transform,
    try_element_at,
    when,
)

from coursemart.functions.dates import parse_date

# Month names and abbreviations, in calendar order.
MONTH_NAMES = (
    "janeiro january jan",
    "fevereiro february fev feb",
    "março marco march mar",
    "abril april abr apr",
    "maio may mai",
    "junho june jun",
    "julho july jul",
    "agosto august ago aug",
    "setembro september sept set sep",
    "outubro october out oct",
    "novembro november nov",
    "dezembro december dez dec",
)

_PLACEHOLDERS = {
    "Y": "(?<year>[1-9][0-9]{3})",
    "y": "(?<year>[1-9][0-9]{3}|[0-9]{2})",
    "M": "(?<month>[0-9]{1,2})",
    "MM": "(?<month>[0-9]{2})",
    "Month": "<(?<month>[0-9]{1,2})>",
    "D": "(?<day>[0-9]{1,2})(?![0-9])(?:st|nd|rd|th|º|°)?",
    "DD": "(?<day>[0-9]{2})",
    "sep": r"[\h./-]{1,3}",
    "gap": r"[\h,./-]*+(?:(?:de|of)\h++)?",
}
# Listed in priority order. Year-first dates are always parsed as year, month, day.
_DATE_TEMPLATES = (
    "{Y}{sep}{M}{sep}{D}",
    "{Y}{gap}{Month}{gap}{D}",
    "{D}{gap}{Month}{gap}{y}",
    "{Month}{gap}{D}{gap}{y}",
    "{D}{sep}{M}{sep}{y}",
    "{M}{sep}{D}{sep}{y}",
    "(?=19|20){Y}{MM}{DD}(?:t?[0-9]{{6}})?",
    "{DD}{MM}(?=19|20){Y}",
)
_TIME_OF_DAY = (
    r"(?<![0-9])[0-9]{1,2}(?::[0-9]{2}(?::[0-9]{2}(?:\.[0-9]++)?)?|h(?:[0-9]{2})?)"
    r"(?:z|[+-][0-9]{2}:?[0-9]{2})?(?![0-9])"
)

# Loads parse conservatively, accepting only full month names and three-letter abbreviations.
_INFORMAL_NAMES = ("marco", "sept")
_FORMAL_MONTHS = {
    name: number
    for number, names in enumerate(MONTH_NAMES, 1)
    for name in names.split()
    if name not in _INFORMAL_NAMES
}
_PART_SEPARATOR = "(?: de |[ ,./-]++)"


def _normalize_date_text(text: Column) -> Column:
    """Strip times of day and replace each month name with its number in ``<>``."""
    text = regexp_replace(text, f"(?i){_TIME_OF_DAY}", " ")
    for number, names in enumerate(MONTH_NAMES, 1):
        pattern = "|".join(names.split())
        text = regexp_replace(
            text, rf"(?iu)(?<!\p{{L}})(?:{pattern})(?!\p{{L}})", f"<{number}>"
        )
    return text


def _extract_date(text: Column, template: str) -> Column:
    # The lookarounds prevent a match from starting or ending inside a longer numeric sequence.
    date_pattern = template.format_map(_PLACEHOLDERS)
    pattern = rf"(?is)\A.*?(?<![0-9])(?<![0-9][./-]){date_pattern}(?![./-]?[0-9]).*"
    iso = regexp_replace(text, pattern, "${year}-${month}-${day}")
    with_century = when(iso.substr(3, 1) == "-", concat(lit("20"), iso)).otherwise(iso)
    return when(text.rlike(pattern), with_century.try_cast("date"))


def _extract_first_date(simplified: Column) -> Column:
    return coalesce(
        *(_extract_date(simplified, template) for template in _DATE_TEMPLATES)
    )


def parse_free_form_date(text: Column) -> Column:
    """Parse dates like ``7 Fev 2024``, ``sexta, 1º de março de 2024`` or ``Jan 5th, 24``.

    Other words and times of day are ignored. Ambiguous dates are parsed day-first, and two-digit
    years fall in the current century. Returns null if the text contains no valid date.
    """
    # Passing the normalized text as a lambda argument evaluates it once, not once per template.
    return transform(array(_normalize_date_text(text)), _extract_first_date)[0]


def parse_or_recover_date(text: Column) -> Column:
    """Parse with `parse_date`, falling back to the leftmost date-like substring.

    This parser is intended for loads, so it is stricter than `parse_free_form_date`. Dates must be
    day-month-year, year-month-day, or start with a month name. The year must have four digits, and
    components must be separated by " de " or by spaces, commas, dots, slashes and hyphens. Returns
    null if the first match is not a valid date.
    """
    year, number = "[1-9][0-9]{3}", "[0-9]{1,2}"
    month_name = f"(?i:{'|'.join(_FORMAL_MONTHS)})".replace("ç", "[çÇ]")
    month = f"(?:{number}|{month_name})"
    part_orders = (
        (number, month, year),
        (year, month, number),
        (month_name, number, year),
    )
    date_pattern = "|".join(map(_PART_SEPARATOR.join, part_orders))
    date_text = regexp_extract(text, f"(?<![A-Za-z0-9])(?:{date_pattern})(?![0-9])", 0)

    first, second, third = (get(split(date_text, _PART_SEPARATOR), i) for i in range(3))
    month_map = str_to_map(lit(",".join(f"{n}:{m}" for n, m in _FORMAL_MONTHS.items())))
    month_from_first, month_from_second = (
        try_element_at(month_map, lower(p)) for p in (first, second)
    )
    month_number = coalesce(month_from_second, second)
    iso = (
        when(
            month_from_first.isNotNull(),
            concat_ws("-", third, month_from_first, second),
        )
        .when(length(first) == 4, concat_ws("-", first, month_number, third))
        .otherwise(concat_ws("-", third, month_number, first))
    )
    return coalesce(parse_date(text), iso.try_cast("date"))

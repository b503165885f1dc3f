"""Text normalisation and formatting Columns."""

import sys
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwire.functions.time import MS_PER_DAY, epoch_day

# Unicode white space: the regex class plus no-break and other separator spaces.
_SPACE = r"[\s\p{Z}\x{0085}\x{FEFF}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@cache
def _foldings() -> tuple[dict[str, str], dict[str, str]]:
    """Letters that full Unicode case folding changes: to one letter, and to several."""
    folded = {c: c.casefold() for c in map(chr, range(sys.maxunicode + 1)) if c.casefold() != c}
    return {c: x for c, x in folded.items() if len(x) == 1}, {c: x for c, x in folded.items() if len(x) > 1}


def case_folded(text: Column) -> Column:
    """Full Unicode case folding."""
    single, several = _foldings()
    longer = text
    for letter, letters in several.items():
        longer = F.replace(longer, F.lit(letter), F.lit(letters))
    text = F.when(text.rlike(f"[{''.join(several)}]"), longer).otherwise(text)
    return F.translate(text, "".join(single), "".join(single.values()))


def merchant_key(c) -> Column:
    """Merchant name matched regardless of case and spacing.

    Leading and trailing white space removed, each inner run of white space
    (Unicode spaces included) replaced by one space, then case-folded.
    """
    collapsed = F.regexp_replace(_col(c), _SPACE + "+", " ")
    trimmed = F.regexp_replace(collapsed, "^ | $", "")
    return case_folded(trimmed)


def currency_code(c) -> Column:
    """Currency with surrounding white space removed, upper-cased."""
    return F.upper(F.regexp_replace(_col(c), "^" + _SPACE + "+|" + _SPACE + "+$", ""))


def millis_text(ms) -> Column:
    """UTC text 'yyyy-MM-dd HH:mm:ss' plus '.' and the milliseconds without trailing zeros.

    No fraction when the milliseconds are zero. Computed from the epoch value, so
    the session time zone does not matter.
    """
    ms = _col(ms)
    day_ms = F.pmod(ms, F.lit(MS_PER_DAY))
    secs = F.floor(day_ms / 1000)
    hh = F.lpad(F.floor(secs / 3600).cast("string"), 2, "0")
    mi = F.lpad(F.floor(F.pmod(secs, 3600) / 60).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(secs, 60).cast("string"), 2, "0")
    frac = F.pmod(day_ms, 1000)
    frac_text = F.when(
        frac != 0,
        F.concat(F.lit("."), F.regexp_replace(F.lpad(frac.cast("string"), 3, "0"), "0+$", "")),
    ).otherwise(F.lit(""))
    return F.concat(
        epoch_day(ms).cast("string"), F.lit(" "), hh, F.lit(":"), mi, F.lit(":"), ss, frac_text
    )

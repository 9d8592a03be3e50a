"""Severity classification and alert message formatting."""

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

NORMAL = "NORMAL"
WARNING = "WARNING"
CRITICAL = "CRITICAL"
SEVERITY_LEVELS = (NORMAL, WARNING, CRITICAL)

# Operator-facing text: alert message prefixes and status line icons.
LABELS = {
    NORMAL: "✅ NORMAL",
    WARNING: "⚠️ UYARI: Bakım Yaklaşıyor",
    CRITICAL: "🚨 KRİTİK UYARI",
}
LABEL_SEPARATOR = " | "
ICONS = {NORMAL: "✅", WARNING: "⚠️", CRITICAL: "🚨"}
UNKNOWN_ICON = "❓"
STATUS_TEMPLATE = "{} [{}] {} | RPM: {} | Bearing: {}°C | Status: {}"


@dataclass(frozen=True)
class Limits:
    """Inclusive speed and temperature thresholds per severity level, as constants or columns."""

    rpm_warning: int | Column = 3000
    rpm_critical: int | Column = 3500
    temp_warning: int | Column = 85
    temp_critical: int | Column = 90


FLEET_THRESHOLDS = Limits()


def reaches_threshold(
    rpm_threshold: int | Column, temp_threshold: int | Column
) -> Column:
    """Check whether the speed or bearing temperature is at or above its threshold."""
    return (F.col("rpm") >= rpm_threshold) | (
        F.col("bearing_temperature") >= temp_threshold
    )


def classify_severity(thresholds: Limits = FLEET_THRESHOLDS) -> Column:
    """Return the highest severity level the reading triggers. Null values never trigger one."""
    conditions = {
        CRITICAL: reaches_threshold(thresholds.rpm_critical, thresholds.temp_critical),
        WARNING: reaches_threshold(thresholds.rpm_warning, thresholds.temp_warning),
    }
    return F.coalesce(
        *(F.when(cond, level) for level, cond in conditions.items()), F.lit(NORMAL)
    )


def has_level(*levels: str) -> Column:
    """Check whether `anomaly_level` exactly matches one of `levels`; false if it is null."""
    level = F.col("anomaly_level")
    return level.isNotNull() & level.isin(*levels)


def is_alert() -> Column:
    """Check whether `anomaly_level` is WARNING or CRITICAL."""
    return has_level(WARNING, CRITICAL)


def alert_counts() -> list[Column]:
    """Return the `warning_rows` and `critical_rows` aggregate expressions."""
    return [
        F.count_if(has_level(WARNING)).alias("warning_rows"),
        F.count_if(has_level(CRITICAL)).alias("critical_rows"),
    ]


def format_alert() -> Column:
    """Build the alert message from the `anomaly_level` label and the machine id, if present."""
    return F.concat_ws(LABEL_SEPARATOR, _lookup_level_text(LABELS), "machine_id")


def format_status(counter: Column) -> Column:
    """Format a classified reading as a fixed-width line, which widens to fit long numbers."""
    values = [
        F.coalesce(_lookup_level_text(ICONS), F.lit(UNKNOWN_ICON)),
        _pad_number(counter, 5, "0"),
        F.col("machine_id"),
        _pad_number(F.col("rpm"), 4, " "),
        _pad_number(F.col("bearing_temperature"), 3, " "),
        F.coalesce("anomaly_level", F.lit("None")),
    ]
    template_parts = map(F.lit, STATUS_TEMPLATE.split("{}"))
    return F.concat_ws("", *chain.from_iterable(zip(template_parts, values)))


def _pad_number(number: Column, width: int, pad_char: str) -> Column:
    digits = number.cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), pad_char)


def _lookup_level_text(text_by_level: dict[str, str]) -> Column:
    lookup_map = F.map_from_arrays(
        F.lit(list(text_by_level)), F.lit(list(text_by_level.values()))
    )
    return F.try_element_at(lookup_map, F.col("anomaly_level"))

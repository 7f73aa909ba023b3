"""SQL expressions that derive clinical values from ECG machine measurements."""

from wardlink.sources.schemas import ECG_AXES


def valid_measure_or_null(measure: str) -> str:
    """Null out measurements outside the valid range, such as the machine's error sentinels 0 and 30000."""
    low, high = (-180, 180) if measure in ECG_AXES else (1, 5000)
    return f"if({measure} >= {low} AND {measure} <= {high}, {measure}, NULL)"


def _interval_duration(start: str, end: str) -> str:
    return f"if({valid_measure_or_null(end)} > {valid_measure_or_null(start)}, {end} - {start}, NULL)"


# Heart rate is in beats per minute and intervals are in milliseconds. QTc uses Bazett's formula.
HEART_RATE = f"60000 / {valid_measure_or_null('rr_interval')}"
PR_INTERVAL = _interval_duration("p_onset", "qrs_onset")
QRS_WIDTH = _interval_duration("qrs_onset", "qrs_end")
QTC_INTERVAL = f"{_interval_duration('qrs_onset', 't_end')} / sqrt({valid_measure_or_null('rr_interval')} / 1000)"

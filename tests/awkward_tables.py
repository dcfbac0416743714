"""Small synthetic tables that cover every edge case the jobs are expected to handle."""

import random
from datetime import date, datetime, time, timedelta

from tallywick.schemas import EXPORTED_ACTION_SCHEMA
from tests.helpers import action, make_message, write_tables

USER_IDS = [None, 0, -1, 2**63 - 1, -(2**63), *range(1, 60)]
ACTIONS = ["view"] * 12 + ["like"] * 4 + [None, "", "View", "like ", "share"]
OS_VALUES = ["iOS", "Android"] * 6 + [
    None,
    "",
    "Unknown",
    " padded ",
    "tab\tbreak\nreturn\rnul\0",
    'quote " and \\ slash \\t \\B \\\\n',
    "\\N",
    "\ufeff#ОС \uffff",
    "\ufeff#ОС 😀",
    "x" * 5000,
]
CITIES = ["North"] * 5 + ["North ", "north", "", "Юг", None]

# The dates have gaps: two full weeks in February and many individual days.
DAYS = [
    date(2025, 12, 1) + timedelta(offset)
    for offset in [
        0,
        5,
        6,
        7,
        20,
        31,
        33,
        34,
        36,
        38,
        39,
        40,
        41,
        45,
        46,
        52,
        69,
        89,
        90,
        94,
        95,
        96,
    ]
]
TIMES_OF_DAY = [time.min, time.max, time(1), time(12), time(12)]
LOAD_DELAYS = [timedelta(minutes=1)] * 8 + [
    timedelta(hours=hours) for hours in (-30, 13, 24, 25, 200)
]

HEADER = "\t".join(EXPORTED_ACTION_SCHEMA.names)
VALID_FIELDS = dict(
    zip(
        EXPORTED_ACTION_SCHEMA.names,
        "1|2|2026-01-02 03:04:05|view|0|iOS|30|1|ads|North".split("|"),
    )
)


def make_export_line(**overrides):
    return "\t".join({**VALID_FIELDS, **overrides}.values())


# Valid and deliberately malformed export lines, each with its expected status.
EXPORT_LINE_CASES = [
    (HEADER, "header"),
    (make_export_line(), "ok"),
    (make_export_line(user_id="-9223372036854775808", age="-2147483648"), "ok"),
    (make_export_line(post_id="0" * 40 + "7", gender="-0"), "ok"),
    (make_export_line(time="2024-02-29 23:59:59"), "ok"),
    (make_export_line(time="0001-01-01 00:00:00"), "ok"),
    (make_export_line(os=' "Тест" \\n ', city="\\n"), "ok"),
    (make_export_line(user_id="\\N", time="", action="\\N"), "ok"),
    ("\t" * 9, "ok"),
    (make_export_line(user_id="9223372036854775808"), "bad_value"),
    (make_export_line(age="2147483648"), "bad_value"),
    *[
        (make_export_line(age=text), "bad_value")
        for text in ("+1", " 1", "1 ", "1\n", "1.0", "1e3", "-", "٣")
    ],
    (make_export_line(time="2026-02-29 00:00:00"), "bad_value"),
    (make_export_line(time="2026-01-02 24:00:00"), "bad_value"),
    (make_export_line(time="2026-01-02 23:59:60"), "bad_value"),
    (make_export_line(time="0000-01-01 00:00:00"), "bad_value"),
    (make_export_line(time="2026-01-02T03:04:05"), "bad_value"),
    (make_export_line(time="2026-1-2 03:04:05"), "bad_value"),
    (make_export_line(time="2026-01-02 03:04:05.1"), "bad_value"),
    (HEADER + " ", "bad_value"),
    ("", "bad_shape"),
    (make_export_line() + "\t", "bad_shape"),
    ("export broke off " * 500, "bad_shape"),
    (HEADER, "header"),
]


def make_export_rows(texts, file_name="export.tsv", first_id=0):
    return [
        dict(
            line_id=first_id + line_no,
            file_name=file_name,
            line_no=line_no,
            line_text=text,
        )
        for line_no, text in enumerate(texts, start=1)
    ]


def _generate_timestamps(rng):
    event_time = datetime.combine(rng.choice(DAYS), rng.choice(TIMES_OF_DAY))
    return None if rng.random() < 0.02 else event_time, event_time + rng.choice(
        LOAD_DELAYS
    )


def _generate_feed_actions(rng):
    rows = []
    for _ in range(2500):
        event_time, loaded_at = _generate_timestamps(rng)
        # Skew a third of the rows to one user, and have some users first appear on later dates.
        user_id = 7 if rng.random() < 1 / 3 else rng.choice(USER_IDS)
        if event_time and rng.random() < 0.15:
            cohort_date = rng.choice(
                [day for day in DAYS if day <= event_time.date()][-3:]
            )
            user_id = cohort_date.toordinal() * 10 + rng.randrange(9)
        rows.append(
            action(
                user_id,
                event_time,
                rng.choice(ACTIONS),
                loaded_at,
                post_id=rng.choice([None, 1, 2]),
                gender=rng.choice([0, 0, 1, 1, 2, -1, None]),
                os=rng.choice(OS_VALUES),
                age=rng.choice([9, 25, 25, 100, -1, None]),
                exp_group=rng.choice([0, 1, 1, 2, 2, None]),
                source=rng.choice(
                    ["ads", "ads", "organic", "organic", "Ads", "", "Unknown", None]
                ),
                city=rng.choice(CITIES),
            )
        )
    sparse_city_rows = [
        action(1, "2026-02-28 10:00", city="Opened last"),
        action(1, "2025-12-06 10:00", city="Closed first"),
        action(1, "2025-12-01 10:00", None, city="No actions"),
        action(1, "2026-02-28 10:00", None, city="No actions"),
    ]
    return rows + rng.sample(rows, 200) + sparse_city_rows


def _generate_message_actions(rng):
    user_ids = [*USER_IDS[:25], 1001, 1002]
    rows = [
        make_message(
            rng.choice(user_ids),
            rng.choice([*user_ids, 2001, 7, 7, 7]),
            *_generate_timestamps(rng)
        )
        for _ in range(700)
    ]
    return rows + rng.sample(rows, 100) + [make_message(5, 5, "2026-03-06 09:00")]


def _generate_load_runs(rng):
    attempts = [
        (
            day,
            datetime.combine(day, time.min)
            + timedelta(hours=rng.choice([25, 25, 26, 90])),
        )
        for day in [*DAYS[2:-1], date(2026, 2, 15)]
        for _ in range(rng.randint(1, 3))
    ]
    outcomes = ["success"] * 4 + ["failed", "Success", None]
    return [
        dict(
            run_id=run_id,
            report_day=day,
            started_at=started_at,
            outcome=rng.choice(outcomes),
        )
        for run_id, (day, started_at) in enumerate(attempts)
    ]


def _parse_date_range(start, end):
    return dict(
        start_day=start and date.fromisoformat(start),
        end_day=end and date.fromisoformat(end),
    )


def write_edge_case_tables(folder, seed=7):
    rng = random.Random(seed)
    experiments = [
        ("2026-01-02", "2026-01-08", 1, 2),
        ("2026-01-04", None, 2, 0),
        ("2026-01-02", "2026-01-08", 1, 1),
        ("2026-01-02", "2026-01-08", 1, 9),
        ("2026-01-08", "2026-01-02", 1, 2),
        ("2027-01-01", "2027-01-02", 1, 2),
    ]
    periods = [
        ("2026-01-15", "2026-01-18"),
        ("2026-01-15", "2026-01-18"),
        ("2026-01-17", "2026-01-22"),
        ("2026-02-12", None),
        (None, "2026-02-12"),
        ("2026-02-20", "2026-02-18"),
        ("2026-03-13", "2026-03-13"),
    ]
    schema_drift_lines = [
        make_export_line(age="25.0", gender="1e2", city=""),
        make_export_line(post_id="9" * 19, city=""),
    ]
    return write_tables(
        folder,
        feed_actions=_generate_feed_actions(rng),
        message_actions=_generate_message_actions(rng),
        feed_export_lines=make_export_rows([text for text, _ in EXPORT_LINE_CASES])
        + make_export_rows(schema_drift_lines * 2, "drifting.tsv", 100)
        + make_export_rows([HEADER], "header_only.tsv", 200),
        experiments=[
            dict(
                experiment_id=experiment_id,
                control_group=control,
                treatment_group=treatment,
            )
            | _parse_date_range(start, end)
            for experiment_id, (start, end, control, treatment) in enumerate(
                experiments
            )
        ],
        unusual_periods=[
            dict(period_id=n) | _parse_date_range(*period)
            for n, period in enumerate(periods)
        ],
        load_runs=_generate_load_runs(rng),
    )

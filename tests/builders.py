"""Small raw inputs built row by row for unit tests."""

from clickpath.schemas import RAW_ACTION_COLUMNS, RAW_ACTION_SCHEMA, TASK_SCHEMA, USER_SCHEMA


def raw_actions(spark, rows):
    """Raw action rows from dicts; missing columns are null, date defaults from the time."""
    records = []
    for row in rows:
        row = dict(row)
        if "date" not in row:
            row["date"] = (row.get("action_time") or "2026-11-05 00:00:00")[:10]
        records.append(tuple(row.get(c) for c in RAW_ACTION_COLUMNS))
    return spark.createDataFrame(records, RAW_ACTION_SCHEMA)


def users(spark, rows):
    """User rows from (user_id, age, professional, city, sex)."""
    return spark.createDataFrame(
        [(uid, f"user{uid}", f"name{uid}", age, prof, city, sex) for uid, age, prof, city, sex in rows], USER_SCHEMA
    )


def tasks(spark, rows):
    """Task rows from (task_id, task_name, task_type, task_param)."""
    return spark.createDataFrame(
        [(tid, name, "2026-11-01 00:00:00", None, None, kind, "created", param) for tid, name, kind, param in rows],
        TASK_SCHEMA,
    )


def session_rows(session_id, seconds=(), steps=None, user_id=1, start="2026-11-05 10:00:00", **extra):
    """Actions of one session: one at each offset in ``seconds`` from ``start``, or
    ``steps`` actions all at ``start``."""
    import datetime as dt

    base = dt.datetime.fromisoformat(start)
    offsets = list(seconds) if steps is None else [0] * steps
    return [
        {"session_id": session_id, "user_id": user_id, "page_id": 1,
         "action_time": (base + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S"), **extra}
        for s in offsets
    ]

"""Small hand-built rows in the raw export and source layouts."""

import datetime as dt

from flatfold.config import RAW_SCHEMA, SOURCE_SCHEMA


def entry(key, s=None, i=None, d=None):
    return {"key": key, "value": {"string_value": s, "int_value": i, "double_value": d}}


def source_row(name, ts, bag, user="1.1", day=dt.date(2026, 1, 26), **extra):
    row = {f.name: None for f in SOURCE_SCHEMA.fields}
    row.update(
        user_pseudo_id=user,
        event_name=name,
        event_date=day,
        event_timestamp=ts,
        version="1.0",
        country="US",
        platform="IOS",
        event_params=bag,
    )
    row.update(extra)
    return row


def source_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in SOURCE_SCHEMA.fields) for r in rows], SOURCE_SCHEMA)


def raw_row(name, ts, bag, suffix="20260126", event_date="20260126", user="1.1"):
    row = {f.name: None for f in RAW_SCHEMA.fields}
    row.update(
        shard_suffix=suffix,
        event_date=event_date,
        event_timestamp=ts,
        event_name=name,
        event_params=bag,
        user_pseudo_id=user,
        stream_id="s1",
        platform="ANDROID",
        app_info={"id": "app", "version": "4.2.1", "install_source": "store"},
        geo={"country": "DE", "continent": "Europe", "region": None, "sub_continent": "Western Europe"},
        device={
            "category": "mobile",
            "mobile_brand_name": "B",
            "mobile_model_name": "M",
            "operating_system": "Android",
            "operating_system_version": "14",
            "language": "de",
            "is_limited_ad_tracking": "No",
            "advertising_id": "ad-1",
            "time_zone_offset_seconds": 3600,
        },
        user_ltv={"revenue": 1.5},
    )
    return row


def raw_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in RAW_SCHEMA.fields) for r in rows], RAW_SCHEMA)

"""Silences of a shift, with times written out by hand, and alerts that rise and fall as uploads arrive."""

import datetime as dt

from toolpath.settings import Settings
from toolpath.streaming import silences as module

DAY = dt.date(2024, 9, 3)


def at(clock, day=DAY):
    return dt.datetime.combine(day, dt.time.fromisoformat(clock))


def tables(spark):
    night = at("22:00"), at("06:00", DAY + dt.timedelta(days=1))
    shifts = [(1, "M1", at("06:00"), at("10:00")), (2, "M1", *night), (3, "M1", at("06:00"), at("05:00")), (4, "M9", at("06:00"), at("10:00"))]
    schema = "shift_id long, machine string, shift_start timestamp_ntz, shift_end timestamp_ntz"
    return spark.createDataFrame(shifts, schema), spark.createDataFrame([("M1", 1)], "machine string, roster_pos long")


def found(df):
    return sorted((r.shift_id, r.silent_since, r.alert_at, r.resumed_at) for r in df.collect())


def test_alerts_rise_while_silent_and_fall_with_late_events(spark, tmp_path):
    shifts, roster = tables(spark)
    schema = "seq long, event_time timestamp_ntz, user_name string, machine string, batch_date date, g_code string, x_pos double, y_pos double, fro double"
    source, store = str(tmp_path / "source"), str(tmp_path / "store")

    def upload(*rows):
        rows = [(seq, time, user, machine, DAY, None, 0.0, 0.0, 0.0) for seq, time, machine, user in rows]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        module.start_silence_alerts(stream, shifts, roster, Settings(), store, str(tmp_path / "checkpoint")).awaitTermination()
        return found(module.read_silence_alerts(spark, store))

    # Exactly half an hour is no alert; M2 only moves the clock; a far-off clock and an excluded account count nowhere.
    first = upload((1, at("06:30"), "M1", "ana"), (2, at("07:10"), "M2", "ana"), (3, at("07:05"), "M1", "ADMIN"), (4, dt.datetime(2099, 1, 1), "M2", "ana"))
    assert first == [(1, at("06:30"), at("07:00"), None)]
    assert upload((5, at("07:20"), "M1", "ana")) == [(1, at("06:30"), at("07:00"), at("07:20"))]
    withdrawn = upload((6, at("06:50"), "M1", "ana"), (7, at("07:40"), "M2", "ana"))
    assert withdrawn == []
    module.finish_silence_alerts(spark, store, shifts, roster, Settings())
    night = at("22:00")
    assert found(module.read_silence_alerts(spark, store)) == [(1, at("07:20"), at("07:50"), None), (2, night, at("22:30"), None)]


def test_silences_across_midnight_and_equal_times(spark):
    shifts, roster = tables(spark)
    after = DAY + dt.timedelta(days=1)
    times = [at("06:00"), at("06:00"), at("07:00"), at("09:45"), at("22:10"), at("00:30", after), at("05:30", after)]
    events = spark.createDataFrame([("M1", t.date(), t) for t in times], "machine string, report_date date, event_time timestamp_ntz")
    got = found(module.silences(module.planned_shifts(shifts, roster), events))
    assert got == [
        (1, at("06:00"), at("06:30"), at("07:00")),
        (1, at("07:00"), at("07:30"), at("09:45")),
        (2, at("22:10"), at("22:40"), at("00:30", after)),
        (2, at("00:30", after), at("01:00", after), at("05:30", after)),
    ]

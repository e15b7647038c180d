"""Reports made straight from CSV files. The files' lines are made up for the test."""

from toolpath.plans.file_report import report_from_files
from toolpath.settings import Settings


def test_files_to_report(spark, tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()
    header = "DATE_TIME,MACHINE,X_POS,Y_POS,FRO,USER,G-CODE\n"
    moving = [f"2024-09-02 08:00:{s:02d},M1,{s * 10},0,100,ana,A.tap\n" for s in range(0, 60, 2)]
    (folder / "a.csv").write_text(header + "".join(moving[:15]) + "not a time,M1,1,1,1,ana,A.tap\n")
    (folder / "b.csv").write_text(header + "".join(moving[15:]) + "2024-09-02 09:00:00,M1\n")
    roster = spark.createDataFrame([("M1", 1), ("M2", 2)], "machine string, roster_pos long")
    tables = report_from_files(spark, str(folder), roster, Settings(), str(tmp_path / "store"))
    totals = {r.machine: (r.coverage, r.operation_min, r.motion_min, r.n_cycles) for r in tables["totals"].collect()}
    assert totals == {"M1": ("active", 0.97, 0.97, 1), "M2": ("no_events", None, None, None)}
    rejected = {(r.file_name, r.line_no, r.reason) for r in tables["rejected_lines"].collect()}
    assert rejected == {("a.csv", 17, "bad_time"), ("b.csv", 17, "field_count")}
    assert tables["position_series"].count() == 30

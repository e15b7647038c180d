"""Plant settings: thresholds, excluded accounts, labels and report calendar.

The plant keeps one settings row. It is read once per job on the driver (it is a
single configuration row, not data) and turned into literals so that Catalyst can
fold the thresholds into the generated code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Settings:
    # Step classification: a step longer than max_gap_s seconds is a stop; an axis
    # speed above max_speed mm/s is a manual coordinate reset; a run shorter than
    # min_run_s seconds carries no motion.
    max_gap_s: float = 3.0
    max_speed: float = 50.0
    min_run_s: float = 10.0
    # Run velocity clamp; by default the same limit as the step classification.
    clamp_limit: float | None = None
    # Accounts whose rows are dropped before pairing (exact, case-sensitive).
    excluded_users: tuple[str, ...] = ("ADMIN", "Pc-Corte-1")
    # Program text meaning "no program loaded", and its labels in reports.
    no_program: str = "No File Loaded."
    no_program_summary_label: str = "Sin definir"
    no_program_detail_label: str = "-"
    # Literals removed from program names for labels, in this order.
    label_strip: tuple[str, ...] = (" (ala 2.5)", ".tap")
    # Weekdays that get a report, Monday = 0.
    report_days: tuple[int, ...] = (0, 1, 2, 3, 4, 5)
    # Report file name; the text "date" is replaced by dd-MM-yyyy.
    report_file_template: str = "reporte_(date).pdf"
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def velocity_limit(self) -> float:
        return self.max_speed if self.clamp_limit is None else self.clamp_limit

    def with_clamp_limit(self, limit: float | None) -> "Settings":
        return replace(self, clamp_limit=limit)

    @classmethod
    def from_table(cls, df: DataFrame) -> "Settings":
        """Build settings from the one-row plant settings table."""
        rows = df.limit(2).collect()
        if len(rows) != 1:
            raise ValueError(f"plant settings must hold exactly one row, found {len(rows)}")
        r = rows[0].asDict()
        return cls(
            max_gap_s=float(r["max_gap_s"]),
            max_speed=float(r["max_speed"]),
            min_run_s=float(r["min_run_s"]),
            excluded_users=tuple(r["excluded_users"] or ()),
            no_program=r["no_program"],
            no_program_summary_label=r["no_program_summary_label"],
            no_program_detail_label=r["no_program_detail_label"],
            label_strip=tuple(r["label_strip"] or ()),
            report_days=tuple(int(d) for d in (r["report_days"] or ())),
            report_file_template=r["report_file_template"],
        )

"""Parse analyser logs with mixed layouts into settled readings."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soilbreath.functions.times import FORMAT_NUMBERS, parse_time
from soilbreath.gases import default_gas_headers
from soilbreath.operators import cells, clock, layout, verdicts
from soilbreath.operators.settings import valid_settings
from soilbreath.plans.flux import FLUX_INPUTS, FluxPlan
from soilbreath.plans.schedule import SchedulePlan
from soilbreath.scale.salting import fits_broadcast
from soilbreath.scale.scratch import materialize, materialize_lookup

_REJECTED_COLUMNS = ["run_id", "line_no", "line_text", "error"]


class LogPlan:
    """Parse any number of logs, given as rows of `run_id`, `line_no` and `line_text`.

    Metadata inferred for each log is joined back to its lines, so the query plan is independent of
    the number of layouts and layouts are never collected to the driver. The lines are scanned three
    times: to find where data starts, to evaluate time formats, and to parse the data. Only the last
    scan shuffles full lines.

    `gas_headers` overrides the built-in catalogue. `time_formats` lists the accepted format numbers
    in order of preference; `[2]` parses ambiguous dates as month-first.
    """

    def __init__(
        self,
        lines: DataFrame,
        gas_headers: DataFrame | None = None,
        time_formats: Sequence[int] = FORMAT_NUMBERS,
    ):
        self.lines = lines
        self._time_formats = time_formats
        self._gas_headers = gas_headers

    @cached_property
    def data_starts(self) -> DataFrame:
        """The separator and first data line of each log, or its layout error."""
        return materialize_lookup(layout.find_data_starts(self._blocks))

    @cached_property
    def headers(self) -> DataFrame:
        """The header of each log that has one."""
        preamble = self._line_heads(by_block=False).filter("line_no < first_data_line")
        return layout.find_headers(
            preamble.groupBy(layout.BLOCK_KEY).agg(*layout.preamble_aggregates())
        )

    @property
    def layouts(self) -> DataFrame:
        """The `separator`, `header_row` and `header_text` of each log, or its layout `error`."""
        return self.data_starts.join(
            self.headers.drop("separator"), "run_id", "left"
        ).select("run_id", "separator", "header_row", "header_text", "error")

    @property
    def text_cells(self) -> DataFrame:
        """Every cell of every log that has a header, as untrimmed text."""
        headers = layout.find_headers(self._tried_blocks)
        logs = self._described_by(
            headers.select("run_id", cells.header_fields().alias("names"))
        )
        return cells.text_cells(self._numbered(self.lines, logs).filter("is_data"))

    @property
    def channels(self) -> DataFrame:
        """One row per log and gas column, with its gas and unit."""
        return self._channels_in(self.headers)

    @property
    def gas_cells(self) -> DataFrame:
        """The raw text of the gas columns by `line_no`, including logs that can't be processed."""
        logs = self._described_by(cells.channels_per_log(self.channels))
        return cells.gas_cells(layout.data_lines(self.lines, logs))

    @property
    def format_trials(self) -> DataFrame:
        """Parse results per candidate time format for each log that has a header."""
        return clock.combine_format_trials(self._tried_blocks)

    @property
    def timestamps(self) -> DataFrame:
        """The timestamp of every data row in logs with a matching time format."""
        formats = clock.choose_time_formats(self.format_trials, self._time_formats)
        logs = self._described_by(formats.select("run_id", "format_no").dropna())
        rows = self._numbered(layout.truncate_to_first_field(self.lines), logs).filter(
            "is_data"
        )
        return clock.with_datetime(rows).select(
            "run_id", "row_no", "format_no", "datetime"
        )

    @property
    def evidence(self) -> DataFrame:
        """Inferred metadata for each log: data start, time format results and gas channels."""
        channels = self._channels_in(layout.find_headers(self._tried_blocks))
        return self.data_starts.join(self.format_trials, "run_id", "left").join(
            cells.channels_per_log(channels), "run_id", "left"
        )

    @cached_property
    def profiles(self) -> DataFrame:
        """The metadata needed to parse each log, or the `error` that makes it unreadable."""
        profiles = verdicts.profile_logs(self.evidence, self._time_formats)
        columns = ["run_id", "n_lines", "is_long", *verdicts.PROFILE_COLUMNS]
        return materialize_lookup(profiles.select(columns))

    @property
    def standardized(self) -> DataFrame:
        """The concentration in mol/L per data row and gas for the readable logs."""
        rows = self._numbered(self.lines, self.profiles.filter("error IS NULL"))
        return standardize(rows.filter("is_data"), "row_no")

    def standardized_and_rejected(self) -> tuple[DataFrame, DataFrame]:
        """Return `standardized` and the lines of unreadable logs, using a single shuffle."""
        if fits_broadcast(self.profiles) and fits_broadcast(self._block_keys):
            return self.standardized, self.rejected_lines(self.profiles)
        rows = self._numbered(self.lines, self.profiles).filter(
            "is_data OR error IS NOT NULL"
        )
        readable, rejected = _materialize_split_by_error(
            rows, "row_no", "separator", "format_no", "channels"
        )
        return standardize(readable, "row_no"), rejected

    def verdicts(self, runs: DataFrame) -> DataFrame:
        """Return each log's validation result: a `readable` flag and any parsing or settings error."""
        return verdicts.validate_logs(self.profiles, runs)

    def rejected_lines(self, validation_results: DataFrame) -> DataFrame:
        """Return the lines of logs that failed validation, each with its log's `error`."""
        rows = layout.join_logs(
            self.lines, _select_errors(validation_results), self._block_keys
        )
        return rows.select(_REJECTED_COLUMNS)

    def flux(self, runs: DataFrame, gas_masses: DataFrame) -> FluxPlan:
        """Build the downstream flux plan for readable logs with valid settings in `runs`."""
        settled = self._schedule(self._accepted(runs, gas_masses)).settled
        return FluxPlan(settled, ["fluxes"], cells.unpack_fluxes)

    def flux_and_rejected(
        self, runs: DataFrame, gas_masses: DataFrame, validation_results: DataFrame
    ) -> tuple[FluxPlan, DataFrame]:
        """Return `flux` for valid logs and `rejected_lines` for the rest, using a single shuffle."""
        valid_runs = runs.join(
            validation_results.filter("error IS NULL"), "run_id", "left_semi"
        )
        run_facts = self._accepted(valid_runs, gas_masses).unionByName(
            _select_errors(validation_results), allowMissingColumns=True
        )
        rows = self._schedule(run_facts).marked.filter("settled OR error IS NOT NULL")
        rows = rows.withColumn("line_no", F.col("seq"))
        settled, rejected = _materialize_split_by_error(rows, *FLUX_INPUTS, "fluxes")
        return (
            FluxPlan(settled, ["fluxes"], cells.unpack_fluxes, is_stored=True),
            rejected,
        )

    @cached_property
    def _blocks(self) -> DataFrame:
        return materialize_lookup(layout.summarize_blocks(self.lines))

    @property
    def _block_keys(self) -> DataFrame:
        return self._blocks.select(layout.BLOCK_KEY)

    def _line_heads(self, by_block: bool) -> DataFrame:
        valid_logs = self.data_starts.filter("error IS NULL")
        truncated_lines = layout.truncate_to_first_field(self.lines, valid_logs)
        return layout.join_logs(truncated_lines, valid_logs, self._block_keys, by_block)

    @cached_property
    def _tried_blocks(self) -> DataFrame:
        truncated_lines = self._line_heads(by_block=True)
        return materialize_lookup(
            clock.evaluate_formats_by_block(
                truncated_lines, *layout.preamble_aggregates()
            )
        )

    def _channels_in(self, headers: DataFrame) -> DataFrame:
        catalogue = self._gas_headers or default_gas_headers(self.lines.sparkSession)
        return cells.gas_channels(headers, catalogue)

    def _described_by(self, log_metadata: DataFrame) -> DataFrame:
        return materialize_lookup(self.data_starts.join(log_metadata, "run_id"))

    def _numbered(self, lines: DataFrame, logs: DataFrame) -> DataFrame:
        """Join `lines` to `logs`, adding `is_data` and `row_no` (position among the data lines)."""
        running_total = F.sum("n_rows").over(
            Window.partitionBy("run_id").orderBy("block")
        )
        offsets = materialize_lookup(
            self._block_keys.join(self._tried_blocks, layout.BLOCK_KEY, "left").select(
                *layout.BLOCK_KEY,
                (running_total - F.col("n_rows")).alias("rows_before")
            )
        )
        block_window = Window.partitionBy(layout.BLOCK_KEY).orderBy(
            F.desc("is_data"), "line_no"
        )
        return (
            layout.join_logs(lines, logs, offsets, by_block=True)
            .withColumn("is_data", layout.is_data_line())
            .withColumn(
                "row_no", F.col("rows_before") + F.row_number().over(block_window)
            )
        )

    def _accepted(self, runs: DataFrame, gas_masses: DataFrame) -> DataFrame:
        with_masses = cells.attach_channel_masses(
            self.profiles.filter("error IS NULL"), gas_masses
        )
        return with_masses.join(valid_settings(runs), "run_id")

    def _schedule(self, run_facts: DataFrame) -> SchedulePlan:
        exprs = (
            "run_id",
            "line_no AS seq",
            "CAST(NULL AS TIMESTAMP_NTZ) AS datetime",
            "line_text",
        )
        return SchedulePlan(
            self.lines.selectExpr(*exprs),
            materialize_lookup(run_facts),
            _parse_data_lines,
            clocks=layout.truncate_to_first_field(self.lines).selectExpr(*exprs),
            places=self._blocks.selectExpr("run_id", "first_line AS seq"),
        )


def _select_errors(validation_results: DataFrame) -> DataFrame:
    return validation_results.filter("error IS NOT NULL").select("run_id", "error")


def _materialize_split_by_error(
    rows: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize lines once, partitioned by error status, and return (valid, rejected)."""
    output_columns = dict.fromkeys([*_REJECTED_COLUMNS, *columns])
    flagged = rows.select(
        *output_columns, F.col("error").isNotNull().alias("is_rejected")
    )
    materialized = materialize(flagged, partition_by="is_rejected")
    return materialized.filter("NOT is_rejected"), materialized.filter(
        "is_rejected"
    ).select(_REJECTED_COLUMNS)


def _parse_data_lines(rows: DataFrame) -> DataFrame:
    """Parse timestamped data lines. Rows that already have a `datetime` or `error` pass through."""
    filtered = clock.with_time_text(rows).filter(
        "datetime IS NOT NULL OR error IS NOT NULL"
        " OR (seq >= first_data_line AND time_text IS NOT NULL)"
    )
    return filtered.withColumns(
        {
            "datetime": F.coalesce(
                "datetime", parse_time("time_text", F.col("format_no"))
            ),
            "fluxes": cells.flux_array(),
            "line_text": F.when(F.col("error").isNotNull(), F.col("line_text")),
        }
    )


def standardize(rows: DataFrame, row_key: str) -> DataFrame:
    """Convert data lines joined with their log's profile to one row per line and gas, in mol/L."""
    concentration = cells.cell_concentration(F.col("cell"), F.col("scale"))
    return cells.gas_cells(clock.with_datetime(rows)).select(
        "run_id", row_key, "datetime", "gas", concentration.alias("concentration")
    )

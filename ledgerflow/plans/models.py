"""The model graph from the export tables to the reports.

Each property is a DataFrame defined from the ones it depends on.  A model
that feeds several others (silver documents, the classified documents, the
dimensions and facts) is written once as a Parquet table when a
``workspace`` folder is given, and every consumer reads that table: the
deduplication shuffle never runs twice, and a lost executor does not send
the whole lineage back to the raw export.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame

from ledgerflow import preset
from ledgerflow.operators import bronze as bronze_ops
from ledgerflow.operators import dimensions, facts, silver
from ledgerflow.session import COMPRESSION
from ledgerflow.sources.tables import ExportTables


class InvoiceModels:
    """Bronze, silver and gold models of one export, in dependency order."""

    def __init__(
        self,
        tables: ExportTables,
        salt: str = preset.DEFAULT_SALT,
        bronze: DataFrame | None = None,
        workspace: str | None = None,
        written: tuple[str, ...] = ("slv_documentos_clasificados",),
    ):
        """``bronze`` replaces the bronze history derived from the tables, for loads kept elsewhere.

        ``workspace`` is a shared folder (on a cluster, below the checkpoint
        folder) where the models named in ``written`` are written once.  The
        classified documents are the default: every dimension and fact reads
        them, and they carry the deduplication shuffle.
        """
        self.tables = tables
        self.salt = salt
        self._bronze = bronze
        self.workspace = workspace.rstrip("/") if workspace else None
        self.written = frozenset(written)

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        """A model read by several others: written once to the workspace when asked, else left lazy."""
        if self.workspace is None or name not in self.written:
            return df
        location = f"{self.workspace}/{name}"
        df.write.mode("overwrite").parquet(location, compression=COMPRESSION)
        return df.sparkSession.read.parquet(location)

    @cached_property
    def lines(self) -> DataFrame:
        """Bronze lines that still carry their workbook id and requested period."""
        return bronze_ops.loaded_lines(self.tables.rows, self.tables.workbooks, self.salt)

    @cached_property
    def bronze(self) -> DataFrame:
        if self._bronze is not None:
            return self._bronze.select(*bronze_ops.BRONZE_COLUMNS)
        return self.lines.select(*bronze_ops.BRONZE_COLUMNS)

    @cached_property
    def latest(self) -> DataFrame:
        return silver.keep_latest(self.bronze)

    @cached_property
    def silver(self) -> DataFrame:
        return self._shared(silver.type_documents(self.latest), "slv_documentos")

    @cached_property
    def classified(self) -> DataFrame:
        return self._shared(silver.silver_classified(self.silver, self.tables.categories), "slv_documentos_clasificados")

    @cached_property
    def calendar(self) -> DataFrame:
        return self._shared(dimensions.dim_date(self.classified), "dim_fecha")

    @cached_property
    def categories(self) -> DataFrame:
        return dimensions.dim_category(self.tables.labels)

    @cached_property
    def counterparties(self) -> DataFrame:
        return self._shared(dimensions.dim_counterparty(self.classified), "dim_tercero")

    @cached_property
    def facts(self) -> DataFrame:
        return self._shared(facts.fact_documents(self.classified), "fct_documentos")

    @cached_property
    def payroll(self) -> DataFrame:
        return self._shared(facts.fact_payroll_monthly(self.classified), "fct_nomina_mensual")

    @cached_property
    def report(self) -> DataFrame:
        return facts.report_documents(
            self.facts, self.calendar, self.categories, self.counterparties, self.tables.payment_terms
        )

    @cached_property
    def balance(self) -> DataFrame:
        return facts.report_monthly_balance(self.facts, self.payroll, self.calendar)

    ALL_MODELS: tuple[str, ...] = (
        "slv_documentos", "slv_documentos_clasificados", "dim_fecha", "dim_tercero", "fct_documentos",
        "fct_nomina_mensual",
    )

    def by_model_name(self, names: Collection[str] | None = None) -> dict[str, DataFrame]:
        """Models and lookups under the table names that the data checks use: all, or only ``names``."""
        sources = {
            "slv_documentos": lambda: self.silver,
            "slv_documentos_clasificados": lambda: self.classified,
            "dim_fecha": lambda: self.calendar,
            "dim_tercero": lambda: self.counterparties,
            "dim_categoria": lambda: self.categories,
            "fct_documentos": lambda: self.facts,
            "fct_nomina_mensual": lambda: self.payroll,
            "rpt_documentos": lambda: self.report,
            "rpt_balance_mensual": lambda: self.balance,
            "categoria_documento": lambda: self.tables.categories,
            "categoria_etiqueta": lambda: self.tables.labels,
            "forma_pago": lambda: self.tables.payment_terms,
        }
        return {name: source() for name, source in sources.items() if names is None or name in names}

"""One job per report: each reads the export tables from a folder and returns its result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
export tables as ``<name>.parquet``.  Jobs that publish a table write it
below the session's shared storage folder (see
:func:`ledgerflow.session.storage_root`) and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import bronze as bronze_ops
from ledgerflow.operators import audits, checks, contract, credit, dimensions, facts, history, names, profile, receivables, reports, silver, sketches, storage
from ledgerflow.plans.latest import LatestVersions, add_history
from ledgerflow.plans.models import InvoiceModels
from ledgerflow.session import COMPRESSION, fresh_folder, id_salt
from ledgerflow.sources.tables import read_export_tables, read_table


def _models(spark: SparkSession, tables_dir: str, written: tuple[str, ...] | None = None) -> InvoiceModels:
    """Models of one export; models read by several others are written once to a fresh folder."""
    workspace = fresh_folder(spark, "models")
    tables = read_export_tables(spark, tables_dir)
    if written is None:
        return InvoiceModels(tables, id_salt(spark), workspace=workspace)
    return InvoiceModels(tables, id_salt(spark), workspace=workspace, written=written)


def _lazy_models(spark: SparkSession, tables_dir: str) -> InvoiceModels:
    """Models of one export, nothing written: for jobs where each model has a single reader."""
    return InvoiceModels(read_export_tables(spark, tables_dir), id_salt(spark))


def _checked_models(spark: SparkSession, tables_dir: str, *rule_sets) -> dict[str, DataFrame]:
    """The models that the rules name; those that feed others are written once."""
    return _models(spark, tables_dir, written=InvoiceModels.ALL_MODELS).by_model_name(checks.models_of(*rule_sets))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.export_lines(read_table(spark, tables_dir, "einvoice_rows"))


def publish_table(df: DataFrame, name: str) -> DataFrame:
    """Write a model as a Parquet table in the shared storage folder and return it read back."""
    spark = df.sparkSession
    location = fresh_folder(spark, name)
    df.write.mode("overwrite").option("path", location).saveAsTable(name)
    return spark.read.parquet(location)  # by place: a session view may carry the same name


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a session view (silver models are views)."""
    df.createOrReplaceTempView(name)
    return df


# Contract checks and landing ------------------------------------------------------------


def check_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook, the contract header names it lacks and the entries it adds, and whether it passes."""
    return contract.check_contract(read_table(spark, tables_dir, "invoice_workbooks"))


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header spelling seen in the workbooks with its snake-case name, file count and collisions."""
    return contract.normalize_columns(read_table(spark, tables_dir, "invoice_workbooks"))


def issue_date_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines whose issue date is missing, malformed or not a real day, with their file."""
    t = read_export_tables(spark, tables_dir)
    return contract.issue_date_validation(t.rows, t.workbooks)


def workbook_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit row per workbook: lines, header verdict, bad dates and whether it loads."""
    t = read_export_tables(spark, tables_dir)
    return contract.workbook_load_audit(t.rows, t.workbooks)


def ingest_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load accepted workbooks into a month-partitioned landing folder, each load replacing its months."""
    t = read_export_tables(spark, tables_dir)
    return storage.ingest_exports(t.rows, t.workbooks, fresh_folder(spark, "landing"))


def _published(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    t = read_export_tables(spark, tables_dir)
    folder = fresh_folder(spark, "landing")
    storage.ingest_exports(t.rows, t.workbooks, folder)
    location = fresh_folder(spark, "facturacion_dian")
    table = "facturacion_dian_" + location.rsplit("-", 1)[-1]
    return folder, storage.publish_bronze(spark, folder, table, location, id_salt(spark))


def publish_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the landing folder as the pseudonymised month-partitioned bronze table, reconciled."""
    return _published(spark, tables_dir)[1]


def reconcile_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and cent-rounded totals of the landing folder and the published table, compared."""
    folder, table = _published(spark, tables_dir)
    return storage.reconcile(storage.read_month_partitions(spark, folder), table)


def month_replacement_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, lines loaded by accepted workbooks against lines left after month replacement."""
    m = _models(spark, tables_dir)
    folder = storage.ingest_exports(m.tables.rows, m.tables.workbooks, fresh_folder(spark, "landing"))
    return reports.month_replacement_losses(m.bronze, folder)


# Bronze ---------------------------------------------------------------------------------


def bronze_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every accepted workbook, with lineage, pseudonyms and month; no replacement."""
    return _lazy_models(spark, tables_dir).bronze


def document_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each document with the load times between which it held."""
    return history.document_history(_lazy_models(spark, tables_dir).bronze)


def export_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days that no accepted workbook covers, and what is missing because of them."""
    t = read_export_tables(spark, tables_dir)
    return history.export_coverage_gaps(t.rows, t.workbooks)


def pseudonymize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll and support documents of the raw export with hashed recipient id and name."""
    return bronze_ops.pseudonymized_recipients(read_table(spark, tables_dir, "einvoice_rows"), id_salt(spark))


def control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and exact cent-rounded total of the accepted loads."""
    return bronze_ops.control_totals(_lazy_models(spark, tables_dir).bronze)


def document_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose status or total changed between loads, with first and last totals."""
    return reports.document_corrections(_lazy_models(spark, tables_dir).bronze)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issue month, documents whose first load came in a workbook for a later period."""
    return reports.late_arrivals(_lazy_models(spark, tables_dir).lines)


# Silver ---------------------------------------------------------------------------------


def type_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loaded line typed: dates parsed, kept amounts as decimals, 27 columns."""
    return silver.type_documents(_lazy_models(spark, tables_dir).bronze)


def keep_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document id, the line of the most recent load, ties broken on the other columns."""
    return _lazy_models(spark, tables_dir).latest


def silver_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed documents, one per id in its latest loaded version (published as a view)."""
    return publish_view(_lazy_models(spark, tables_dir).silver, "slv_documentos")


def latest_documents_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver documents, kept up from one load to the next in bucketed tables instead of from the whole history."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = LatestVersions(spark, fresh_folder(spark, "latest-versions"), buckets)
    add_history(store, _lazy_models(spark, tables_dir).bronze)
    return silver.type_documents(store.read())


def silver_classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver documents with category, sign, net amounts and counterparty (published as a view)."""
    return publish_view(_lazy_models(spark, tables_dir).classified, "slv_documentos_clasificados")


def check_lookup_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direction and type pairs repeated in the category lookup."""
    return silver.check_lookup_key(read_table(spark, tables_dir, "categoria_documento"))


def reception_time_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, latest documents whose reception time is missing or unreadable."""
    return reports.reception_time_quality(_lazy_models(spark, tables_dir).latest)


def duplicate_folios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prefix and folio pairs shared by two or more document ids."""
    return reports.duplicate_folios(_lazy_models(spark, tables_dir).silver)


def withholding_totals_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly VAT, income and local-tax withholdings on deduplicated documents."""
    return reports.withholding_totals_monthly(_lazy_models(spark, tables_dir).silver)


def unmapped_document_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direction and type pairs the category lookup does not map, with their volume."""
    return reports.unmapped_document_types(_lazy_models(spark, tables_dir).classified)


# Dimensions -----------------------------------------------------------------------------


def calendar_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day the calendar must cover: whole years of all issue dates."""
    return dimensions.calendar_bounds(_lazy_models(spark, tables_dir).classified)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Spanish calendar dimension over whole years of issue dates (written as a table)."""
    return publish_table(_lazy_models(spark, tables_dir).calendar, "dim_fecha")


def dim_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category labels, flow types and display order as a dimension (written as a table)."""
    return publish_table(dimensions.dim_category(read_table(spark, tables_dir, "categoria_etiqueta")), "dim_categoria")


def name_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counterparty documents per tax id and exact name spelling."""
    return dimensions.name_frequencies(_lazy_models(spark, tables_dir).classified)


def canonical_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counterparty tax id, its most frequent spelling and number of spellings."""
    return dimensions.canonical_name(_lazy_models(spark, tables_dir).classified)


def party_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each counterparty is a customer, supplier and contractor."""
    return dimensions.party_roles(_lazy_models(spark, tables_dir).classified)


def customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First, last and number of months in which each customer was invoiced."""
    return dimensions.customer_activity(_lazy_models(spark, tables_dir).classified)


def reference_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest issue month, against which customer recency is measured."""
    return dimensions.reference_month(_lazy_models(spark, tables_dir).classified)


def dim_counterparty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counterparty dimension: name, roles, purchase activity and status (written as a table)."""
    return publish_table(_models(spark, tables_dir).counterparties, "dim_tercero")


def inactive_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose last invoice is three or more months before the latest month."""
    return dimensions.inactive_customers(_models(spark, tables_dir).counterparties)


def name_variants_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counterparties spelled more than one way, with the chosen name and every spelling."""
    return dimensions.name_variants_report(_models(spark, tables_dir).classified)


# Facts and reports ----------------------------------------------------------------------


def fact_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, purchases and contractor documents with signed amounts and size band (written as a table)."""
    return publish_table(_lazy_models(spark, tables_dir).facts, "fct_documentos")


def fact_payroll_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll per month: documents, distinct employees and total (written as a table)."""
    return publish_table(_lazy_models(spark, tables_dir).payroll, "fct_nomina_mensual")


def payroll_employees_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll documents and approximate distinct employees per month, for very large histories."""
    return facts.payroll_employees_approx(_lazy_models(spark, tables_dir).classified)


def category_sums_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed net base of sales, purchases and contractor payments per month."""
    return facts.category_sums_by_month(_lazy_models(spark, tables_dir).facts)


def report_monthly_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly income, expenses and result from tax documents (written as a table); not profit."""
    return publish_table(_models(spark, tables_dir).balance, "rpt_balance_mensual")


def report_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide per-document table dashboards read (written as a table)."""
    return publish_table(_models(spark, tables_dir).report, "rpt_documentos")


def vat_position_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly VAT charged on sales against VAT paid on purchases."""
    return reports.vat_position_monthly(_models(spark, tables_dir).report)


def sales_by_size_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales invoices and their base per month and size band."""
    return reports.sales_by_size_band(_lazy_models(spark, tables_dir).facts)


def new_customers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct new and returning customers per month."""
    return reports.new_customers_monthly(_models(spark, tables_dir).report)


def top_customers_by_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty customers with the largest net sales, ranked."""
    return reports.top_customers_by_sales(_models(spark, tables_dir).report)


def supplier_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per supplier and month with the supplier's share of the month."""
    return reports.supplier_concentration(_models(spark, tables_dir).facts)


def monthly_category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and signed base, VAT and total per month and category label."""
    return reports.monthly_category_summary(_models(spark, tables_dir).report)


def counterparty_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counterparty and month, documents and signed sales, purchases and payments."""
    return reports.counterparty_monthly_activity(_lazy_models(spark, tables_dir).facts)


def payment_terms_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and signed totals per month and payment-terms label."""
    return reports.payment_terms_mix(_models(spark, tables_dir).report)


# Receivables and audits ------------------------------------------------------------------


def receivables_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open credit-sale balance per customer and month; payments without a credit invoice go to the table ``pagos_sin_factura``."""
    m = _models(spark, tables_dir)
    payments = read_table(spark, tables_dir, "payment_status")
    publish_table(receivables.unmatched_payments(m.facts, payments), "pagos_sin_factura")
    return receivables.receivables_by_customer(m.classified, m.facts, payments)


def receivables_ageing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, open instalments by days overdue and the mean days to pay."""
    m = _models(spark, tables_dir)
    return receivables.receivables_ageing(m.classified, m.facts, read_table(spark, tables_dir, "payment_status"))


def credit_note_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each credit note settles of its customer's oldest open credit invoices."""
    m = _models(spark, tables_dir)
    return credit.credit_note_allocation(m.classified, m.facts, read_table(spark, tables_dir, "payment_status"))


def customer_credit_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest credit balance each customer ever reached, and when."""
    m = _models(spark, tables_dir)
    return credit.customer_credit_exposure(m.classified, m.facts, read_table(spark, tables_dir, "payment_status"))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first purchase, the customers who still buy in each later month."""
    return dimensions.customer_retention(_models(spark, tables_dir).classified)


def vat_by_rate_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VAT charged and paid per month and effective rate."""
    return audits.vat_by_rate_band(_lazy_models(spark, tables_dir).classified)


def counterparty_name_merge_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax ids whose chosen names differ only by punctuation, spacing, case or accents."""
    return audits.counterparty_name_merge_candidates(_models(spark, tables_dir).classified)


def similar_party_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of tax ids whose chosen names are one or two letters apart."""
    return names.similar_party_names(_lazy_models(spark, tables_dir).classified)


def issued_number_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice numbers missing from the company's own series."""
    return audits.issued_number_gaps(_lazy_models(spark, tables_dir).silver)


def possible_double_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases that a supplier may have billed twice."""
    return audits.possible_double_invoices(_lazy_models(spark, tables_dir).facts)


def balance_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months whose balance each load changed, and by how much."""
    m = _lazy_models(spark, tables_dir)
    return audits.balance_restatements(m.bronze, m.tables.categories)


# Data checks ----------------------------------------------------------------------------


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of every column declared not null."""
    return checks.check_not_null(_checked_models(spark, tables_dir, checks.NOT_NULL_RULES))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated values of every column declared unique."""
    return checks.check_unique(_checked_models(spark, tables_dir, checks.UNIQUE_RULES))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside every declared list of allowed values."""
    return checks.check_accepted_values(_checked_models(spark, tables_dir, checks.ACCEPTED_VALUES_RULES))


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child keys without a parent row, per declared relationship."""
    return checks.check_relationships(_checked_models(spark, tables_dir, checks.RELATIONSHIP_RULES))


def run_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 50 declared data assertions with their failures."""
    models = _models(spark, tables_dir, written=InvoiceModels.ALL_MODELS).by_model_name()
    # Two checks read the wide report, so the few columns they need are written once.
    location = fresh_folder(spark, "checked-report")
    models["rpt_documentos"].select(checks.columns_of("rpt_documentos")).write.parquet(location, compression=COMPRESSION)
    models["rpt_documentos"] = spark.read.parquet(location)
    return checks.run_checks(models)


# Profile --------------------------------------------------------------------------------


def profile_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and columns of the raw export."""
    return profile.profile_shape(_lines(spark, tables_dir))


def profile_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus lines on the document id and on prefix plus folio."""
    return profile.profile_duplicates(_lines(spark, tables_dir))


def profile_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns holding nulls, with count and share of lines."""
    return profile.profile_nulls(_lines(spark, tables_dir))


def profile_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a total, and their sum, per document type."""
    return profile.profile_by_type(_lines(spark, tables_dir))


def profile_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issued against received lines."""
    return profile.profile_value_counts(_lines(spark, tables_dir))


def profile_null_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document types of lines with a null prefix."""
    return profile.profile_null_breakdown(_lines(spark, tables_dir))


def profile_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest issue date and unparseable dates."""
    return profile.profile_date_range(_lines(spark, tables_dir))


def profile_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per issue month."""
    return profile.profile_by_month(_lines(spark, tables_dir))


def iqr_fence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact outlier threshold: third quartile plus three interquartile ranges of invoice totals."""
    return profile.iqr_fence(_lines(spark, tables_dir))


def iqr_fence_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate outlier threshold from approximate quartiles, one pass."""
    return profile.iqr_fence_approx(_lines(spark, tables_dir))


def _stored(sketch: DataFrame, name: str) -> DataFrame:
    """Monthly sketches written to the shared storage folder and read back."""
    location = fresh_folder(sketch.sparkSession, name)
    sketch.write.parquet(location)
    return sketch.sparkSession.read.schema(sketch.schema).parquet(location)


def iqr_fence_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate outlier threshold of every month, quarter and year, from stored monthly sketches."""
    return sketches.iqr_fence_by_period(_stored(sketches.monthly_invoice_totals(_lines(spark, tables_dir)), "invoice-totals"))


def payroll_employees_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct employees of every month, quarter and year, from stored monthly sketches."""
    return sketches.payroll_employees_by_period(_stored(sketches.monthly_employees(_lazy_models(spark, tables_dir).classified), "payroll-employees"))


def profile_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of any type above the invoice outlier threshold."""
    return profile.profile_outliers(_lines(spark, tables_dir))


def top_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest lines above the outlier threshold, ranked."""
    return profile.top_outliers(_lines(spark, tables_dir))


def profile_zero_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a zero total outside tax-authority events."""
    return profile.profile_zero_totals(_lines(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole profile of the raw export as one ordered metrics table."""
    return profile.quality_report(read_table(spark, tables_dir, "einvoice_rows"))

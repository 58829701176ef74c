"""Business constants of the invoice export and its models.

The values below are the fixed vocabulary of the tax authority's export and
of the company's lookups.  Operators take them as default arguments so that
another export or another chart of categories can be plugged in.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 32 spreadsheet header names of the export, in their usual order.  A
# workbook is accepted only when its header holds exactly this set.
EXPORT_HEADERS: tuple[str, ...] = (
    "Tipo de documento", "CUFE/CUDE", "Folio", "Prefijo", "Divisa", "Forma de Pago",
    "Medio de Pago", "Fecha Emisión", "Fecha Recepción", "NIT Emisor", "Nombre Emisor",
    "NIT Receptor", "Nombre Receptor", "IVA", "ICA", "IC", "INC", "Timbre", "INC Bolsas",
    "IN Carbono", "IN Combustibles", "IC Datos", "ICL", "INPP", "IBUA", "ICUI",
    "Rete IVA", "Rete Renta", "Rete ICA", "Total", "Estado", "Grupo",
)

# Export columns that are amounts; every other export column is text.
AMOUNT_COLUMNS: tuple[str, ...] = (
    "iva", "ica", "ic", "inc", "timbre", "inc_bolsas", "in_carbono", "in_combustibles",
    "ic_datos", "icl", "inpp", "ibua", "icui", "rete_iva", "rete_renta", "rete_ica", "total",
)

# Export column names: each header folded to ASCII snake case, in header order.
EXPORT_COLUMNS: tuple[str, ...] = (
    "tipo_de_documento", "cufe_cude", "folio", "prefijo", "divisa", "forma_de_pago",
    "medio_de_pago", "fecha_emision", "fecha_recepcion", "nit_emisor", "nombre_emisor",
    "nit_receptor", "nombre_receptor", "iva", "ica", "ic", "inc", "timbre", "inc_bolsas",
    "in_carbono", "in_combustibles", "ic_datos", "icl", "inpp", "ibua", "icui",
    "rete_iva", "rete_renta", "rete_ica", "total", "estado", "grupo",
)

EXPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType() if c in AMOUNT_COLUMNS else T.StringType()) for c in EXPORT_COLUMNS]
)

# One parsed spreadsheet line: the export columns and the workbook it came from.
EXPORT_ROW_SCHEMA = T.StructType(EXPORT_SCHEMA.fields + [T.StructField("workbook_id", T.LongType())])

WORKBOOK_SCHEMA = T.StructType([
    T.StructField("workbook_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("period_from", T.DateType()),
    T.StructField("period_to", T.DateType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
])

DOCUMENT_CATEGORY_SCHEMA = T.StructType([
    T.StructField("grupo", T.StringType()),
    T.StructField("tipo_de_documento", T.StringType()),
    T.StructField("categoria", T.StringType()),
    T.StructField("signo", T.LongType()),
])

CATEGORY_LABEL_SCHEMA = T.StructType([
    T.StructField("categoria", T.StringType()),
    T.StructField("etiqueta", T.StringType()),
    T.StructField("tipo_flujo", T.StringType()),
    T.StructField("orden", T.LongType()),
])

PAYMENT_TERMS_SCHEMA = T.StructType([
    T.StructField("codigo", T.StringType()),
    T.StructField("forma_pago", T.StringType()),
])
PAYMENT_STATUS_SCHEMA = T.StructType([
    T.StructField("installment_id", T.LongType()),
    T.StructField("cufe_cude", T.StringType()),
    T.StructField("due_on", T.DateType()),
    T.StructField("amount_due", T.DoubleType()),
    T.StructField("paid_on", T.DateType()),
    T.StructField("amount_paid", T.DoubleType()),
])

# Lineage columns added to every loaded line.
SOURCE_FILE = "_archivo_origen"
LOAD_TIME = "_fecha_carga"

# Directions of a document relative to the company.
ISSUED = "Emitido"
RECEIVED = "Recibido"

# Document types whose recipient is a natural person (employee or contractor);
# their recipient id and name are pseudonymised before publication.
PERSON_DOCUMENT_TYPES: tuple[str, ...] = ("Nomina Individual", "Documento soporte con no obligados")
DEFAULT_SALT = "test-salt"

INVOICE_TYPE = "Factura electrónica"
CREDIT_NOTE_TYPE = "Nota de crédito electrónica"
EVENT_TYPE = "Application response"

SALES = "venta"
PURCHASES = "compra"
CONTRACTORS = "pago_prestadores"
PAYROLL = "nomina"
COMMERCIAL_CATEGORIES: tuple[str, ...] = (SALES, PURCHASES, CONTRACTORS)
ALL_CATEGORIES: tuple[str, ...] = (SALES, PURCHASES, CONTRACTORS, PAYROLL, "evento_dian")

# Sales-invoice size bands over the base without VAT: below the first bound,
# up to and including the second, above it; other documents do not apply.
SIZE_BAND_LOW = 500_000
SIZE_BAND_HIGH = 10_000_000
SIZE_BANDS: tuple[str, ...] = (
    "1. Menos de 500 mil", "2. De 500 mil a 10 millones", "3. Más de 10 millones", "No aplica",
)
NOT_APPLICABLE = "No aplica"

# Payment code of a sale on credit.
CREDIT_TERMS = "2"
CUSTOMER_NEW = "Nuevo"
CUSTOMER_RETURNING = "Recurrente"
CUSTOMER_ACTIVE = "Activo"
CUSTOMER_INACTIVE = "Inactivo"
INACTIVE_AFTER_MONTHS = 3
UNKNOWN_PAYMENT_TERMS = "Sin dato"
PAYMENT_TERM_LABELS: tuple[str, ...] = ("Contado", "Crédito", "Sin dato")
FLOW_TYPES: tuple[str, ...] = ("ingreso", "egreso")

# Outlier rule of the quality profile: third quartile plus this many
# interquartile ranges of invoice totals; the report lists this many rows.
OUTLIER_IQR_MULTIPLIER = 3.0
OUTLIERS_SHOWN = 5

# A publication passes reconciliation when the rounded totals differ by at most this.
RECONCILE_TOLERANCE = "0.01"

# Lowercase Spanish month names, January first.
MONTH_NAMES: tuple[str, ...] = (
    "enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto",
    "septiembre", "octubre", "noviembre", "diciembre",
)
# Lowercase Spanish weekday names, Sunday first.
WEEKDAY_NAMES: tuple[str, ...] = ("domingo", "lunes", "martes", "miércoles", "jueves", "viernes", "sábado")

# Money columns of the silver layer, in output order.
SILVER_AMOUNTS: tuple[str, ...] = (
    "total", "iva", "inc", "ic", "inc_bolsas", "ica", "rete_iva", "rete_renta", "rete_ica",
)

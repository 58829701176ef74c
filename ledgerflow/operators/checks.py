"""Declared data assertions over the lookups and the silver and gold models.

Each check returns one row per rule with its number of failures; a rule
passes when that number is 0.  Failing rules are reported, not raised, so a
refresh can publish its models together with the list of what is wrong.
Rules on the same table are evaluated in one aggregation where possible.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import preset

# (model, column) pairs declared not null.
NOT_NULL_RULES: tuple[tuple[str, str], ...] = (
    ("slv_documentos", "cufe_cude"), ("slv_documentos", "fecha_emision"), ("slv_documentos", "total"),
    ("slv_documentos_clasificados", "cufe_cude"), ("slv_documentos_clasificados", "categoria"),
    ("dim_fecha", "fecha"),
    ("dim_tercero", "nit"), ("dim_tercero", "nombre"),
    ("dim_categoria", "categoria"),
    ("fct_documentos", "cufe_cude"), ("fct_documentos", "fecha_emision"), ("fct_documentos", "nit_tercero"),
    ("fct_documentos", "categoria"), ("fct_documentos", "base_neta"), ("fct_documentos", "rango_factura"),
    ("fct_nomina_mensual", "periodo"), ("fct_nomina_mensual", "total_nomina"),
    ("rpt_documentos", "cufe_cude"), ("rpt_documentos", "tercero"), ("rpt_documentos", "tipo_cliente_mes"),
    ("rpt_documentos", "estado_cliente"), ("rpt_documentos", "forma_pago"),
    ("rpt_balance_mensual", "periodo"),
    ("categoria_documento", "categoria"), ("categoria_documento", "signo"),
    ("categoria_etiqueta", "categoria"),
    ("forma_pago", "codigo"),
)

# (model, column) pairs declared unique.
UNIQUE_RULES: tuple[tuple[str, str], ...] = (
    ("categoria_etiqueta", "categoria"), ("forma_pago", "codigo"),
    ("slv_documentos", "cufe_cude"), ("slv_documentos_clasificados", "cufe_cude"),
    ("dim_fecha", "fecha"), ("dim_tercero", "nit"), ("dim_categoria", "categoria"),
    ("fct_documentos", "cufe_cude"), ("fct_nomina_mensual", "periodo"),
    ("rpt_documentos", "cufe_cude"), ("rpt_balance_mensual", "periodo"),
)

# (model, column, allowed values); values are compared as text.
ACCEPTED_VALUES_RULES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("categoria_documento", "categoria", preset.ALL_CATEGORIES),
    ("categoria_documento", "signo", ("-1", "0", "1")),
    ("categoria_etiqueta", "tipo_flujo", preset.FLOW_TYPES),
    ("fct_documentos", "rango_factura", preset.SIZE_BANDS),
    ("rpt_documentos", "tipo_cliente_mes", (preset.CUSTOMER_NEW, preset.CUSTOMER_RETURNING, preset.NOT_APPLICABLE)),
    ("rpt_documentos", "estado_cliente", (preset.CUSTOMER_ACTIVE, preset.CUSTOMER_INACTIVE, preset.NOT_APPLICABLE)),
    ("rpt_documentos", "forma_pago", preset.PAYMENT_TERM_LABELS),
)

# (child model, child column, parent model, parent column).
RELATIONSHIP_RULES: tuple[tuple[str, str, str, str], ...] = (
    ("categoria_etiqueta", "categoria", "categoria_documento", "categoria"),
    ("fct_documentos", "fecha_emision", "dim_fecha", "fecha"),
    ("fct_documentos", "nit_tercero", "dim_tercero", "nit"),
    ("fct_documentos", "categoria", "dim_categoria", "categoria"),
    ("fct_nomina_mensual", "periodo", "dim_fecha", "fecha"),
)

RUN_CHECKS_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("other_model", T.StringType()),
    T.StructField("other_column", T.StringType()),
    T.StructField("allowed", T.ArrayType(T.StringType())),
    T.StructField("failures", T.LongType()),
])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _grouped(rules):
    by_model: dict[str, list] = {}
    for rule in rules:
        by_model.setdefault(rule[0], []).append(rule)
    return by_model


def _row_rules(models: Mapping[str, DataFrame], not_null, accepted_values) -> DataFrame:
    """Failures of the rules that look at one row at a time.

    All rules of a model are counted into one row, which is then unfolded, so
    that each model is scanned once.
    """
    parts = []
    for model, rules in _grouped([*((model, column, None) for model, column in not_null), *accepted_values]).items():
        results = []
        for _, column, allowed in rules:
            value = F.col(column)
            fails = value.isNull() if allowed is None else value.isNotNull() & ~value.cast("string").isin(list(allowed))
            results.append(F.struct(
                F.lit("not_null" if allowed is None else "accepted_values").alias("check"),
                F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                (F.lit(None).cast("array<string>") if allowed is None else F.array(*map(F.lit, allowed))).alias("allowed"),
                F.count_if(fails).cast("long").alias("failures"),
            ))
        parts.append(models[model].agg(F.array(*results).alias("results")).select(F.inline("results")))
    return _union(parts)


def check_not_null(models: Mapping[str, DataFrame], rules=NOT_NULL_RULES) -> DataFrame:
    """Null count of each declared not-null column; one scan per model."""
    return _row_rules(models, rules, ()).select("model", "column_name", "failures")


def _packed(table: DataFrame, column: str) -> list[Column]:
    """Columns that are equal where ``column`` is: lower-case hexadecimal texts, as document ids are, go by their bytes, half as long."""
    if table.schema[column].dataType != T.StringType():
        return [F.col(column)]
    as_bytes = F.unhex(column)
    is_hex = F.coalesce(F.lower(F.hex(as_bytes)) == F.col(column), F.lit(False))
    return [F.when(is_hex, as_bytes).alias("_bytes"), F.when(~is_hex, F.col(column)).alias("_text")]


def check_unique(models: Mapping[str, DataFrame], rules=UNIQUE_RULES) -> DataFrame:
    """Number of distinct non-null values occurring in more than one row."""
    parts = []
    for model, column in rules:
        repeated = (
            models[model].filter(F.col(column).isNotNull())
            .groupBy(*_packed(models[model], column)).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count_if(F.col("n") > 1).alias("failures"))
        )
        parts.append(repeated.select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.col("failures").cast("long")
        ))
    return _union(parts)


def check_accepted_values(models: Mapping[str, DataFrame], rules=ACCEPTED_VALUES_RULES) -> DataFrame:
    """Rows whose non-null value, as text, lies outside the allowed list; one scan per model."""
    return _row_rules(models, (), rules).select("model", "column_name", "allowed", "failures")


def check_relationships(models: Mapping[str, DataFrame], rules=RELATIONSHIP_RULES) -> DataFrame:
    """Child rows whose non-null key matches no parent value.

    Rows are counted per key before the anti join, so a key held by a large
    share of the rows joins as one.
    """
    parts = []
    for model, column, parent, parent_column in rules:
        keys = models[parent].select(F.col(parent_column).alias("_key"))
        child = models[model].filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_key")).agg(F.count(F.lit(1)).alias("n"))
        orphans = child.join(keys, "_key", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))
        parts.append(orphans.select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"),
            F.lit(parent).alias("other_model"), F.lit(parent_column).alias("other_column"),
            F.col("failures").cast("long"),
        ))
    return _union(parts)


def run_checks(models: Mapping[str, DataFrame]) -> DataFrame:
    """All declared assertions as one table: check kind, rule and failures."""
    checked = (
        _row_rules(models, NOT_NULL_RULES, ACCEPTED_VALUES_RULES)
        .unionByName(check_unique(models).withColumn("check", F.lit("unique")), allowMissingColumns=True)
        .unionByName(check_relationships(models).withColumn("check", F.lit("relationships")), allowMissingColumns=True)
    )
    return checked.select(*[F.col(field.name).cast(field.dataType).alias(field.name) for field in RUN_CHECKS_SCHEMA])


def models_of(*rule_sets) -> set[str]:
    """The models that rules name, as child or as parent."""
    return {rule[0] for rules in rule_sets for rule in rules} | {rule[2] for rules in rule_sets for rule in rules if len(rule) == 4}


def columns_of(model: str) -> list[str]:
    """The columns of a model that any declared rule reads."""
    own = {rule[1] for rules in (NOT_NULL_RULES, UNIQUE_RULES, ACCEPTED_VALUES_RULES, RELATIONSHIP_RULES) for rule in rules if rule[0] == model}
    return sorted(own | {rule[3] for rule in RELATIONSHIP_RULES if rule[2] == model})

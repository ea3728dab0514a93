"""Tests for table-level cleaning, validation, schema conformance and auditing."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from coursemart.errors import (
    AuditError,
    ColumnError,
    DuplicateKeyError,
    RejectedDeliveryError,
)
from coursemart.operators import sales
from coursemart.operators.audit import require_audit_passed
from coursemart.operators.conform import conform_text, conform_typed
from coursemart.operators.engagement import get_latest_engagement
from coursemart.operators.versions import require_unique, upsert
from coursemart.plans.cleaning import clean_transactions, recover_free_form_dates
from coursemart.schemas import ENGAGEMENT_FEED, FACT, METRICS, SALE_KEY, SALES_FEED
from tests.odd_tables import (
    SCHEMAS,
    make_fact_row,
    make_observation,
    make_report_row,
    make_sale,
    write_tables,
)
from tests.support import to_sorted_tuples


@pytest.fixture
def feed(spark):
    rows = [
        make_sale(1),
        make_sale(2, valor_brl="cortesia", plano_adquirido="N/A"),
        make_sale(
            3,
            delivery_id=2,
            cpf_aluno="nenhum",
            data_transacao="ontem",
            cep_cobranca="",
        ),
        make_sale(4, delivery_id=2, id_transacao="NULL"),
    ]
    return spark.createDataFrame(rows, SALES_FEED)


def test_clean_sales_casts_valid_rows_and_drops_student_name(feed):
    cleaned_df = sales.clean_sales(feed).drop("seq", "delivery_id", "received_at")
    assert to_sorted_tuples(cleaned_df) == [
        (
            "S1",
            "111.222.333-44",
            date(2024, 3, 5),
            "2024-03",
            Decimal(80),
            "Redes",
            "04000001",
        ),
        ("S2", "111.222.333-44", date(2024, 3, 5), "2024-03", None, None, "04000001"),
    ]


def test_clean_sales_accepts_aliases_and_extra_columns(feed):
    renamed_df = (
        feed.withColumnsRenamed(sales.ALIASES)
        .drop("nome_aluno")
        .withColumn("n.f.", lit(1))
    )
    cleaned_df = sales.clean_sales(renamed_df)
    assert "n.f." in cleaned_df.columns
    assert to_sorted_tuples(cleaned_df.drop("n.f.")) == to_sorted_tuples(
        sales.clean_sales(feed)
    )


def test_missing_columns_are_reported_in_sorted_order(feed):
    incomplete_df = feed.drop("valor_brl", "cep_cobranca").withColumnRenamed(
        "cpf_aluno", "CPF_ALUNO"
    )
    with pytest.raises(ColumnError, match="sales: cep_cobranca, cpf_aluno, valor$"):
        sales.clean_sales(incomplete_df)


def test_clean_sales_raises_on_alias_collision(feed):
    with pytest.raises(ColumnError, match="more than once: valor"):
        sales.clean_sales(feed.withColumn("valor", lit("1")))


def test_require_accepted_raises_with_invalid_row_count(feed):
    deliveries_df = sales.validate_deliveries(sales.validate_sales(feed))
    sales.require_accepted(deliveries_df.where("delivery_id = 1"))
    with pytest.raises(RejectedDeliveryError, match="Delivery 2 has 2 invalid rows"):
        sales.require_accepted(deliveries_df)


def test_cleaning_logs_dropped_row_count(spark, tmp_path, caplog):
    rows = [
        make_sale(1),
        make_sale(2, id_transacao="NA"),
        make_sale(3, cpf_aluno="?", cep_cobranca=None),
    ]
    cleaned_df = clean_transactions(
        spark, write_tables(tmp_path, transaction_feed=rows)
    )
    assert to_sorted_tuples(cleaned_df, "seq") == [(1,)]
    assert "2 invalid sales" in caplog.text


def test_date_recovery_applies_only_to_unparsed_dates(spark, tmp_path):
    raw_dates = ("05/03/2024", "5 de março de 2024", "pendente", None)
    rows = [
        make_sale(seq, data_transacao=raw_date)
        for seq, raw_date in enumerate(raw_dates)
    ]
    data_dir = write_tables(tmp_path, transaction_feed=rows)
    assert to_sorted_tuples(recover_free_form_dates(spark, data_dir)) == [
        (1, "5 de março de 2024", date(2024, 3, 5), "2024-03", 1),
        (2, "pendente", None, None, None),
    ]


def test_latest_observation_is_kept_even_with_null_metrics(spark):
    rows = [
        make_observation(
            9, mes_referencia="2024-03-01", horas_assistidas="sem registro"
        ),
        make_observation(2, mes_referencia="2024-03-31", cpf_aluno="111.222.333-44"),
        make_observation(10, mes_referencia=None),
        make_observation(11, cpf_aluno="12"),
    ]
    latest_df = get_latest_engagement(spark.createDataFrame(rows, ENGAGEMENT_FEED))
    assert to_sorted_tuples(latest_df) == [("111.222.333-44", "2024-03", 9, None, 40.0)]


def test_engagement_requires_key_columns_but_not_metrics(spark):
    engagement_df = spark.createDataFrame([make_observation(1)], ENGAGEMENT_FEED)
    assert to_sorted_tuples(
        get_latest_engagement(engagement_df.drop(*METRICS)), *METRICS
    ) == [(None, None)]
    with pytest.raises(ColumnError, match="engagement: cpf_aluno, mes_referencia$"):
        get_latest_engagement(engagement_df.select("seq"))


def test_conform_text_nulls_invalid_values_and_lists_their_columns(spark):
    rows = [
        make_report_row(1, "007", valor="79.995"),
        make_report_row(2, "x" * 51, valor="NaN", percentual_conclusao="1000"),
        make_report_row(3, "", valor="1,5"),
    ]
    conformed_df = conform_text(spark.createDataFrame(rows, SCHEMAS["pending_report"]))
    assert to_sorted_tuples(
        conformed_df, "seq", "id_transacao", "valor", "bad_columns"
    ) == [
        (1, "007", Decimal("80.00"), ""),
        (2, None, None, "id_transacao,percentual_conclusao"),
        (3, None, None, "id_transacao,valor"),
    ]


def test_conform_typed_rounds_doubles_as_decimals_and_nulls_nan(spark):
    metrics = {
        "horas_assistidas": lit(1.005),
        "percentual_conclusao": lit(float("nan")),
    }
    conformed_df = conform_typed(
        spark.createDataFrame([make_fact_row("a")], FACT).withColumns(metrics)
    )
    assert to_sorted_tuples(conformed_df, *METRICS, "bad_columns") == [
        (Decimal("1.01"), None, "")
    ]


def test_upsert_replaces_entire_rows_and_is_idempotent(spark):
    existing_df = spark.createDataFrame([make_fact_row("a"), make_fact_row("b")], FACT)
    incoming_df = spark.createDataFrame(
        [make_fact_row("b", curso=None), make_fact_row("b ")], FACT
    )
    merged_df = upsert(existing_df, require_unique(incoming_df, SALE_KEY), SALE_KEY)
    assert to_sorted_tuples(merged_df, "id_transacao", "curso") == [
        ("a", "Redes"),
        ("b", None),
        ("b ", "Redes"),
    ]
    assert to_sorted_tuples(
        upsert(merged_df, incoming_df, SALE_KEY)
    ) == to_sorted_tuples(merged_df)
    with pytest.raises(DuplicateKeyError, match="2 values of id_transacao"):
        require_unique(incoming_df.union(incoming_df), SALE_KEY)


def test_audit_error_reports_first_failed_rule(spark):
    valid_df = spark.createDataFrame(
        [make_fact_row("a"), make_fact_row("b", cpf_aluno=None)], FACT
    )
    require_audit_passed(valid_df)
    unmasked_df = valid_df.fillna({"cpf_aluno": ""})
    with_name_df = unmasked_df.withColumn("nome_aluno", lit(None).cast("string"))
    cases = {
        "masked_tax_id": unmasked_df,
        "no_name_column": with_name_df,
        "unique_id": with_name_df.union(with_name_df),
    }
    for rule, invalid_df in cases.items():
        with pytest.raises(AuditError, match=rule):
            require_audit_passed(invalid_df)

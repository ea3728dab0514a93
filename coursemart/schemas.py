"""Schema definitions and fact table column limits.

Column names are Portuguese because they are part of the data contract with producers and consumers:
a CPF is the 11-digit taxpayer id of a student (aluno), and a CEP is an 8-digit postal code.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge ``base_schemas`` and then ``columns``; a repeated name overrides the type in place."""
    column_types = {
        field.name: field.dataType for base in base_schemas for field in base
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SALE_KEY = ("id_transacao",)
STUDENT_ID = "cpf_padronizado"
STUDENT_MONTH_KEY = (STUDENT_ID, "mes_referencia")
METRICS = ("horas_assistidas", "percentual_conclusao")
LOCATION = ("cidade", "uf", "bairro")
FREE_TEXT = ("curso", "cidade", "bairro")
SALE_VALUES = ("cpf_padronizado", "data_transacao", "valor", "curso", "cep_cobranca")

SALES_FEED = build_schema(
    seq=LONG,
    delivery_id=LONG,
    received_at=TIMESTAMP,
    id_transacao=STRING,
    cpf_aluno=STRING,
    nome_aluno=STRING,
    data_transacao=STRING,
    valor_brl=STRING,
    plano_adquirido=STRING,
    cep_cobranca=STRING,
)
ENGAGEMENT_FEED = build_schema(
    seq=LONG,
    received_at=TIMESTAMP,
    cpf_aluno=STRING,
    mes_referencia=STRING,
    horas_assistidas=STRING,
    percentual_conclusao=STRING,
)
DELIVERED_FILES = build_schema(
    file_id=LONG, file_name=STRING, received_at=TIMESTAMP, file_bytes=BinaryType()
)

STAGED_SALES = build_schema(
    seq=LONG,
    delivery_id=LONG,
    id_transacao=STRING,
    cpf_padronizado=STRING,
    data_transacao=DATE,
    mes_referencia=STRING,
    valor=AMOUNT,
    curso=STRING,
    cep_cobranca=STRING,
)
STAGED_ENGAGEMENT = build_schema(
    cpf_padronizado=STRING,
    mes_referencia=STRING,
    seq=LONG,
    horas_assistidas=DOUBLE,
    percentual_conclusao=DOUBLE,
)

POSTAL_LOOKUP = build_schema(cep=STRING, cidade=STRING, uf=STRING, bairro=STRING)
HOLIDAY_LOOKUP = build_schema(ano=LONG, datas=ArrayType(STRING))
HOLIDAY_CACHE = build_schema(HOLIDAY_LOOKUP, datas=ArrayType(DATE))

FACT = build_schema(
    id_transacao=STRING,
    cpf_aluno=STRING,
    data_transacao=DATE,
    mes_referencia=STRING,
    valor=DecimalType(12, 2),
    curso=STRING,
    cep_cobranca=STRING,
    cidade=STRING,
    uf=STRING,
    bairro=STRING,
    venda_em_feriado=BOOLEAN,
    horas_assistidas=DecimalType(10, 2),
    percentual_conclusao=DecimalType(5, 2),
    data_processamento_utc=TIMESTAMP,
)
# Maximum length, in characters, of the fact table's bounded string columns.
FACT_TEXT_LIMITS = {
    "id_transacao": 50,
    "cpf_aluno": 20,
    "mes_referencia": 7,
    "cep_cobranca": 8,
    "uf": 2,
}

REPORT = build_schema(
    FACT, valor=AMOUNT, horas_assistidas=DOUBLE, percentual_conclusao=DOUBLE
)

REJECTIONS = build_schema(
    delivery_id=LONG, reason=STRING, bad_rows=LONG, bad_columns=STRING
)
FILE_STATUSES = build_schema(
    feed=STRING, file_id=LONG, file_name=STRING, verdict=STRING, missing_columns=STRING
)
AUDIT_FINDINGS = build_schema(
    rule_name=STRING,
    violations=LONG,
    passed=BOOLEAN,
    first_failure=BOOLEAN,
    total_rows=LONG,
    distinct_ids=LONG,
)

"""Schema definitions and spreadsheet headers for the input tables and the report."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
DATE_ARRAY = ArrayType(DATE)
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``fields``, followed by one nullable column per keyword argument."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


ACCOUNT = schema(
    member_id=LONG,
    member_name=STRING,
    region=STRING,
    zone=STRING,
    client_type=STRING,
    cut_text=STRING,
    status=STRING,
    age_initial=INT,
    age_today=INT,
    collected=DOUBLE,
    overdue_period=DOUBLE,
    campaign=STRING,
    auto_debit=STRING,
    stated_tenure=DOUBLE,
    member_age=INT,
    phone_home=STRING,
    phone_mail=STRING,
    phone_family=STRING,
    phone_mobile=STRING,
    phone_office=STRING,
    email=STRING,
    assignee=STRING,
    segment=STRING,
    assistant=STRING,
    overdue_today=DOUBLE,
    oldest_concept=STRING,
)
# Account phone columns, ordered from most to least likely to reach the member.
PHONE_COLUMNS = (
    "phone_mobile",
    "phone_home",
    "phone_mail",
    "phone_office",
    "phone_family",
)
PORTFOLIO_SHEET = schema(*ACCOUNT, portfolio_type=STRING, team=STRING)
LEDGER = schema(*PORTFOLIO_SHEET, first_seen=DATE)

CONTACT_SHEET = schema(
    debtor_id=STRING,
    contact_date=STRING,
    promise_date=STRING,
    action=STRING,
    response=STRING,
    reason=STRING,
)
CONTACTS = schema(*CONTACT_SHEET, agent=STRING, note=STRING, logged_at=TIMESTAMP_NTZ)

TABLES = {
    "portfolio": schema(*PORTFOLIO_SHEET, snapshot_date=DATE),
    "ledger": LEDGER,
    "contacts": CONTACTS,
    "response_map": schema(
        response=STRING,
        response_rank=INT,
        contacted=INT,
        direct_contact=INT,
        effective=INT,
    ),
    "cut_calendar": schema(cut_day=INT, fall_day=INT),
    "segment_risk": schema(segment=STRING, risk=STRING, snapshot_date=DATE),
    "list_revesta": schema(member_id=LONG, snapshot_date=DATE),
    "list_acr": schema(member_id=LONG, snapshot_date=DATE),
    "enrolment": schema(member_id=STRING, joined_at=TIMESTAMP_NTZ),
    "profiles": schema(member_id=STRING, profile_group=STRING, snapshot_date=DATE),
    "call_trial": schema(member_id=LONG, arm=STRING, drawn_on=DATE),
    "workbooks": schema(
        path=STRING,
        folder=STRING,
        file_name=STRING,
        feed=STRING,
        modified_at=TIMESTAMP_NTZ,
        content=BinaryType(),
    ),
}

# Columns that a source may omit; they default to null.
OPTIONAL_COLUMNS = frozenset({"team"})

# Tables that keep undeclared columns. Extra contact log columns distinguish contact attempts,
# and extra cut calendar columns are passed through to the report.
OPEN_SCHEMA_TABLES = frozenset({"contacts", "cut_calendar"})

REPORT = schema(
    *(field for field in ACCOUNT if field.name != "oldest_concept"),
    cut_day=INT,
    cut_passed=BOOLEAN,
    roll_state=STRING,
    amount_band=STRING,
    risk=STRING,
    work_priority=STRING,
    last_contact=DATE,
    promise_date=STRING,
    promise_status=STRING,
    action=STRING,
    response=STRING,
    reason=STRING,
    contacted=INT,
    direct_contact=INT,
    effective=INT,
    contact_count=LONG,
    promise_kept=INT,
    age_capped=INT,
    in_revesta=STRING,
    in_acr=STRING,
    in_relief=STRING,
    recent_contact=STRING,
    small_balance=STRING,
    worked_flag=INT,
    oldest_concept=STRING,
    fall_day=INT,
    tenure_months=INT,
    tenure_band=STRING,
    profile_group=STRING,
)

# Maps each column to its header in the offices' sheets and the exported report. The double
# spaces and the AUXIILIAR misspelling are intentional: they match the source files.
_HEADERS = {
    "member_id": "CEDULA ASOCIADO",
    "member_name": "NOMBRE ASOCIADO",
    "region": "REGIONAL",
    "zone": "ZONA",
    "client_type": "TIPO CLIENTE",
    "cut_text": "DESCRIPCIÓN DEL CORTE",
    "status": "DESCRIPCIÓN DEL ESTADO MULTIACTIVA HOY",
    "age_initial": "EDAD CARTERA INICIAL",
    "age_today": "EDAD CARTERA HOY",
    "collected": "VALOR RECAUDO VENCIDO",
    "overdue_period": "VALOR VENCIDO PERIODO",
    "campaign": "SUBCAMPAÑA",
    "auto_debit": "DÉBITO AUTOMÁTICO",
    "stated_tenure": "ANTIGUEDAD DEL ASOCIADO EN {organisation}",
    "member_age": "EDAD ASOCIADO",
    "phone_home": "TELÉFONO RESIDENCIAL",
    "phone_mail": "TELÉFONO CORRESPONDENCIA",
    "phone_family": "TELÉFONO FAMILIAR",
    "phone_mobile": "TELÉFONO CELULAR",
    "phone_office": "TELÉFONO  OFICINA",
    "email": "E-MAIL",
    "assignee": "USUARIO ASIGNADO",
    "segment": "SEGMENTO",
    "assistant": "USUARIO  AUXIILIAR DE GESTIÓN",
    "overdue_today": "VALOR VENCIDO HOY",
    "oldest_concept": "CONCEPTO MAS VENCIDO",
    "portfolio_type": "TIPO CARTERA",
    "team": "ACTOR DE GESTIÓN HOY",
    "debtor_id": "identificacion_deudor",
    "contact_date": "fecha_gestion",
    "promise_date": "fecha_promesa",
    "action": "Acción",
    "response": "Respuesta",
    "reason": "motivo_nopago",
    "cut_day": "DIA_CORTE",
    "cut_passed": "CORTE_PASADO",
    "roll_state": "ESTADO_CARTERA",
    "amount_band": "PRIORIDAD_MONTO",
    "risk": "PRIORIDAD_RIESGO",
    "work_priority": "PRIORIDAD_GESTION",
    "last_contact": "fecha_ultima_gestion",
    "promise_status": "Estado_compromiso",
    "contacted": "Contacto",
    "direct_contact": "Contacto Directo",
    "effective": "Efectivo",
    "contact_count": "Qgestiones",
    "promise_kept": "Promesa_Cumplida",
    "age_capped": "EDAD_CARTERA_HOMOLOGADA",
    "in_revesta": "Revesta",
    "in_acr": "ACR",
    "in_relief": "Alivio_financiero",
    "recent_contact": "Gestion_Reciente",
    "small_balance": "Saldo_menor",
    "worked_flag": "gestion_base",
    "fall_day": "Caida",
    "tenure_months": "Antiguedad_Meses",
    "tenure_band": "Rango_Antiguedad",
    "profile_group": "strAgrupacionPerfil",
}


def sheet_headers(columns: list[str], organisation: str) -> dict[str, str]:
    """Map column names to spreadsheet headers, defaulting to the column name."""
    return {
        name: _HEADERS.get(name, name).replace("{organisation}", organisation)
        for name in columns
    }

"""Input table schemas and schema validation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from leadloom.errors import InputError

Columns = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

# The 61 fields of a vendor enrichment request, in request order, keyed by table column name.
PROFILE_FIELDS: Columns = {
    "contact_id": "bigint",
    "first_name": "string",
    "middle_name": "string",
    "last_name": "string",
    "email": "string",
    "has_canadian_email": "boolean",
    "phone": "string",
    "direct_phone_do_not_call": "boolean",
    "street": "string",
    "city": "string",
    "region": "string",
    "metro_area": "string",
    "zip": "string",
    "state": "string",
    "country": "string",
    "person_has_moved": "string",
    "within_eu": "boolean",
    "within_california": "boolean",
    "within_canada": "boolean",
    "last_updated_date": "string",
    "notice_provided_date": "string",
    "salutation": "string",
    "suffix": "string",
    "job_title": "string",
    "job_function": "array<struct<name:string,department:string>>",
    "company_division": "string",
    "education": "array<struct<school:string,degree:string,area_of_study:string>>",
    "hashed_emails": "array<string>",
    "picture": "string",
    "mobile_phone_do_not_call": "boolean",
    "external_urls": "array<struct<type:string,url:string>>",
    "company_id": "bigint",
    "company_name": "string",
    "company_description_list": "array<string>",
    "company_phone": "string",
    "company_fax": "string",
    "company_street": "string",
    "company_city": "string",
    "company_state": "string",
    "company_zip_code": "string",
    "company_country": "string",
    "company_logo": "string",
    "company_sic_codes": "array<struct<id:string,name:string>>",
    "company_naics_codes": "array<struct<id:string,name:string>>",
    "contact_accuracy_score": "int",
    "company_website": "string",
    "company_revenue": "string",
    "company_revenue_numeric": "bigint",
    "company_employee_count": "bigint",
    "company_type": "string",
    "company_ticker": "string",
    "company_ranking": "array<string>",
    "is_defunct": "boolean",
    "company_social_media_urls": "array<struct<type:string,url:string,follower_count:bigint>>",
    "company_primary_industry": "array<string>",
    "company_industries": "array<string>",
    "company_revenue_range": "string",
    "company_employee_range": "string",
    "employment_history": (
        "array<struct<company_name:string,job_title:string,from_year:int,to_year:int>>"
    ),
    "management_level": "array<string>",
    "location_company_id": "bigint",
}

# Fields required in the profiles table. The remaining fields belong to profile_details.
_REQUIRED_PROFILE_FIELDS = """
    contact_id company_id first_name middle_name last_name email phone job_title
    street city state zip country person_has_moved last_updated_date notice_provided_date
    has_canadian_email direct_phone_do_not_call mobile_phone_do_not_call
    within_eu within_california within_canada
    contact_accuracy_score management_level employment_history
    company_name company_street company_zip_code company_revenue_numeric company_employee_count
    is_defunct company_industries company_description_list
""".split()

TABLES: Mapping[str, Columns] = {
    "targets": {
        "target_id": "bigint",
        "region_id": "bigint",
        "pull_type": "string",
        "industry": "string",
        "industry_codes": "string",
        "titles": "string",
        "pct": "double",
        "contacts_per_site": "int",
    },
    "branches": {
        "branch_id": "bigint",
        "region_id": "bigint",
        "branch_zip": "string",
        "am_count": "int",
    },
    "zip_centroids": {"zip": "string", "lat": "double", "lon": "double"},
    "companies": {
        "company_id": "bigint",
        "company_name": "string",
        "industry_codes": "string",
        "industry_keywords": "string",
        "country": "string",
        "hq_zip": "string",
        "revenue": "bigint",
        "is_defunct": "boolean",
    },
    "contacts": {
        "contact_id": "bigint",
        "company_id": "bigint",
        "full_name": "string",
        "email": "string",
        "phone": "string",
        "job_title": "string",
        "department": "string",
        "management_level": "string",
        "accuracy_score": "int",
        "country": "string",
        "zip": "string",
        "has_email": "boolean",
        "has_mobile_phone": "boolean",
    },
    "profiles": {
        **{name: PROFILE_FIELDS[name] for name in _REQUIRED_PROFILE_FIELDS},
        "company_text": "string",
    },
    "profile_details": {
        name: data_type
        for name, data_type in PROFILE_FIELDS.items()
        if name == "contact_id" or name not in _REQUIRED_PROFILE_FIELDS
    },
    "intent_signals": {
        "signal_id": "bigint",
        "company_id": "bigint",
        "topic": "string",
        "signal_score": "int",
        "audience_strength": "string",
        "signal_date": "date",
        "published_at": "timestamp",
    },
    "customer_sites": {
        "customer_id": "bigint",
        "service_zip": "string",
        "service_address": "string",
        "billing_zip": "string",
        "billing_address": "string",
    },
    "prospects": {"prospect_id": "bigint", "zip": "string", "street": "string"},
    "account_list": {
        "list_row_id": "bigint",
        "radius_miles": "int",
        "zip": "string",
        "industry_codes": "string",
        "company_name": "string",
        "titles": "string",
        "email": "string",
        "phone": "string",
        "full_name": "string",
    },
    "company_lookups": {
        "row_num": "bigint",
        "company_name": "string",
        "industry": "string",
    },
    "saved_responses": {
        "response_id": "bigint",
        "endpoint": "string",
        "branch_id": "bigint",
        "target_id": "bigint",
        "page": "int",
        "fetched_at": "timestamp",
        "status_code": "int",
        "body": "string",
    },
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def get_table_schema(table: str) -> str:
    """Return a table's declared schema as DDL. Passing it to a reader skips schema inference."""
    return to_ddl(TABLES[table])


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source: str
) -> None:
    """Raise ``InputError`` if any required column is missing."""
    actual_columns = list(actual_columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise InputError(
            f"{source} lacks the columns {missing_columns}; it has {actual_columns}"
        )


def validate_schema(df: DataFrame, table: str) -> None:
    """Raise ``InputError`` unless ``df`` has every column of ``table`` with its declared type."""
    actual_types = dict(df.dtypes)
    require_columns(actual_types, TABLES[table], table)
    type_mismatches = [
        f"{name} is {actual_types[name]}, not {expected_type}"
        for name, expected_type in TABLES[table].items()
        if actual_types[name] != expected_type
    ]
    if type_mismatches:
        raise InputError(
            f"{table} has wrong column types: {'; '.join(type_mismatches)}"
        )

"""Required columns and types for each input table. Other columns are pruned on read."""

from pyspark.sql import Column
from pyspark.sql.functions import col

_PERSON_ADDRESS = (
    "uf_dom string, codmun_dom string, cep string, bairro string, tipologradouro string, "
    "logradouro string, nrologradouro string"
)

SCHEMAS = {
    "states": "code_state bigint, abbrev_state string, name_state string",
    "municipalities": "code_muni bigint, name_muni string, code_state bigint",
    "persons": f"file_offset bigint, cpf string, {_PERSON_ADDRESS}",
    "families": (
        "co_familiar_fam bigint, ano int, co_uf bigint, cd_ibge_cadastro bigint, "
        "no_localidade_fam string, no_tip_logradouro_fam string, no_tit_logradouro_fam string, "
        "no_logradouro_fam string, nu_logradouro_fam string, nu_cep_logradouro_fam bigint"
    ),
    "establishments": (
        "id_estab string, ano int, uf string, codemun string, endereco string, "
        "logradouro string, bairro string, cep string"
    ),
    "school_lines": "file_id bigint, ano int, line_no bigint, raw_line binary",
    "census_addresses": (
        "code_address bigint, ano int, code_state bigint, code_muni bigint, "
        "desc_localidade string, nom_tipo_seglogr string, nom_titulo_seglogr string, "
        "nom_seglogr string, num_andress int, cep string, code_especie int, lon double, lat double"
    ),
    "facility_rows": "sheet_id bigint, row_no bigint, cells array<string>",
    "geocode_cache": (
        "entry_id bigint, cache_name string, logr_completo string, bairro string, cep string, "
        "municipio string, estado string, nivel string, lon double, lat double, cached_at timestamp"
    ),
    "person_updates": (
        "update_id bigint, cpf string, is_removal boolean, changed_at timestamp, "
        f"received_at timestamp, {_PERSON_ADDRESS}"
    ),
    "match_reviews": (
        "review_id bigint, logr_completo string, bairro string, cep string, code_muni bigint, "
        "code_address bigint, same_place boolean"
    ),
    "source_files": (
        "file_path string, scanned_at timestamp, size_bytes bigint, modified_at timestamp"
    ),
}


def column_types(table: str) -> dict[str, str]:
    return dict(column.split(" ") for column in SCHEMAS[table].split(", "))


def column_names(table: str, without: str = "") -> list[str]:
    return [name for name in column_types(table) if name != without]


def typed_columns(table: str) -> list[Column]:
    return [
        col(name).cast(data_type) for name, data_type in column_types(table).items()
    ]

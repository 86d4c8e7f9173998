"""Stored record contracts: checking documents and fetching one for use."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewsift.functions.contract import SUPPORTED_KEYWORDS, ContractError, ObjectRule, check_document, compile_contract
from reviewsift.session import ship_package

DOCUMENT_CHECK = T.StructType([
    T.StructField("usable", T.BooleanType()),
    T.StructField("required", T.ArrayType(T.StringType())),
])


@F.pandas_udf(DOCUMENT_CHECK)
def _document_check(bodies: pd.Series) -> pd.DataFrame:
    results = [check_document(b) for b in bodies]
    return pd.DataFrame({"usable": [r[0] for r in results], "required": [r[1] for r in results]})


def contract_document_check(contracts: DataFrame) -> DataFrame:
    """``contract_id, usable, required`` for every stored contract document."""
    ship_package(contracts.sparkSession)
    checked = contracts.select("contract_id", _document_check(F.col("body")).alias("c"))
    return checked.select("contract_id", "c.usable", "c.required")


def load_contract(contracts: DataFrame, contract_id: int, supported: frozenset[str] = SUPPORTED_KEYWORDS) -> ObjectRule:
    """Compile one stored contract, raising before any feed line is read."""
    rows = contracts.where(F.col("contract_id") == F.lit(contract_id)).select("body").limit(2).collect()
    if len(rows) != 1:
        raise ContractError(f"contract {contract_id} not found exactly once")
    return compile_contract(rows[0].body, supported)

"""Size estimates for Spark's row format: eight bytes per value plus any variable-length data."""

from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tonemill.functions.sql import quoted

_SLOT_BYTES = 8


def estimate_table_bytes(schema: StructType) -> str:
    """Build an aggregate expression that estimates the total size in bytes of rows with this schema."""
    row_bytes = " + ".join(
        _estimate_value_bytes(quoted(column.name), column.dataType) for column in schema
    )
    return f"coalesce(sum({row_bytes}), 0L)"


def _estimate_value_bytes(value: str, data_type: DataType) -> str:
    if (fixed_bytes := _fixed_width_bytes(data_type)) is not None:
        return f"{fixed_bytes}L"
    if isinstance(data_type, StructType):
        payload_bytes = " + ".join(
            _estimate_value_bytes(f"{value}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
    elif not isinstance(data_type, ArrayType):
        payload_bytes = f"octet_length({value})"
    elif (element_bytes := _fixed_width_bytes(data_type.elementType)) is not None:
        payload_bytes = f"{element_bytes}L * array_size({value})"
    else:
        payload_bytes = f"aggregate({value}, 0L, (total, item) -> total + {_estimate_value_bytes('item', data_type.elementType)})"
    return f"({_SLOT_BYTES}L + coalesce({payload_bytes}, 0L))"


def _fixed_width_bytes(data_type: DataType) -> int | None:
    """Return the size in bytes of a fixed-width type, or None for a variable-width type."""
    if isinstance(data_type, StructType):
        field_sizes = [_fixed_width_bytes(field.dataType) for field in data_type]
        return None if None in field_sizes else _SLOT_BYTES + sum(field_sizes)
    return (
        None
        if isinstance(data_type, ArrayType | StringType | BinaryType)
        else _SLOT_BYTES
    )

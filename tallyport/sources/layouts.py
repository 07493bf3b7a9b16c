"""Schema compatibility checks for appending rows to existing files."""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql.types import ArrayType, DataType, StructType

# Each type can be widened losslessly to any later type in its chain.
_TYPE_WIDENING_CHAINS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


def _types_by_path(data_type: DataType, path: str = "") -> Iterator[tuple[str, str]]:
    if isinstance(data_type, StructType):
        yield path, "struct"
        for child in data_type:
            yield from _types_by_path(child.dataType, f"{path}.{child.name.lower()}")
    elif isinstance(data_type, ArrayType):
        yield path, "array"
        yield from _types_by_path(data_type.elementType, f"{path}[]")
    else:
        yield path, data_type.simpleString()


def _is_compatible_type(new_type: str, stored_type: str) -> bool:
    return new_type in (stored_type, "void") or any(
        stored_type in chain[chain.index(new_type) :]
        for chain in _TYPE_WIDENING_CHAINS
        if new_type in chain
    )


def find_type_conflicts(new_schema: StructType, stored_schema: StructType) -> list[str]:
    """Describe each field, at any depth, whose new type is incompatible with its stored type.

    Fields are matched by name. A field missing from one schema is read as null, not a conflict.
    """
    stored_types = dict(_types_by_path(stored_schema))
    return [
        f"{path.removeprefix('.')} is {new_type}, not {stored_types[path]}"
        for path, new_type in _types_by_path(new_schema)
        if path in stored_types
        and not _is_compatible_type(new_type, stored_types[path])
    ]


def find_new_fields(new_schema: StructType, known_schema: StructType) -> list[str]:
    """Return the paths of fields, including nested ones, that exist only in ``new_schema``."""
    known_paths = dict(_types_by_path(known_schema))
    return [
        path.removeprefix(".")
        for path, _ in _types_by_path(new_schema)
        if path not in known_paths
    ]


def find_incompatible_schemas(
    schemas: Mapping[str, StructType],
) -> dict[str, list[str]]:
    """Return the type conflicts of each named schema that needs a cast to merge with the others.

    The most common schema determines the expected types. Ties go to the schema with more string
    fields, since storing a string as a number loses information, and then to the first by name.
    """

    def precedence_key(name: str) -> tuple:
        string_count = sum(
            dtype == "string" for _, dtype in _types_by_path(schemas[name])
        )
        return -schema_counts[schemas[name]], -string_count, name

    schema_counts, expected, incompatible = Counter(schemas.values()), {}, {}
    for name in sorted(schemas, key=precedence_key):
        types = dict(_types_by_path(schemas[name]))
        conflicts = [
            f"{path.removeprefix('.')} is {dtype}, not {expected[path]}"
            for path, dtype in types.items()
            if path in expected
            and not (
                _is_compatible_type(dtype, expected[path])
                or _is_compatible_type(expected[path], dtype)
            )
        ]
        if conflicts:
            incompatible[name] = conflicts
        else:
            expected |= {
                path: dtype for path, dtype in types.items() if dtype != "void"
            }
    return incompatible

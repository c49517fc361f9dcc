"""Discover the built-in queries and their matching `<NAME>_SQL` constants."""

from importlib import import_module
from inspect import getmembers, isfunction, signature
from pkgutil import iter_modules

import driftload.queries

SUPPORT_MODULES = {"sql_terms", "workspace"}

MODULES = [
    import_module(f"driftload.queries.{module.name}")
    for module in iter_modules(driftload.queries.__path__)
    if module.name not in SUPPORT_MODULES
]
QUERIES = {
    name: function
    for module in MODULES
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__
    and list(signature(function).parameters) == ["spark", "sf_dir"]
    and not name.startswith("_")
}
SQL_STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in MODULES
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}

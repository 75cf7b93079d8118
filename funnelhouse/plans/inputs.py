"""Combine the original input tables with the data added by earlier jobs.

The input folder is neither modified nor copied. New batches, exchange rates and event aliases are
stored under the output location and combined with the inputs at read time.
"""

from collections import ChainMap

from funnelhouse.operators.relational import stack
from funnelhouse.plans.load_log import LoadLog
from funnelhouse.sources.keyed_table import KeyedTable
from funnelhouse.sources.schemas import STAGE_TABLES, TABLES, to_ddl
from funnelhouse.sources.store import Store
from funnelhouse.sources.tables import Tables
from funnelhouse.warehouse.rates import RATE_KEY
from funnelhouse.warehouse.spellings import ALIAS_SCHEMA, ALIAS_TABLE


def open_rates_table(store: Store) -> KeyedTable:
    """Open the rate history table maintained by `roll_currency_rates`."""
    return KeyedTable(store, "currency_rates", RATE_KEY, TABLES["currency_rates"])


def open_aliases_table(store: Store) -> KeyedTable:
    """Open the event alias table maintained by `extend_event_mapping`."""
    return KeyedTable(store, ALIAS_TABLE, ["alias"], ALIAS_SCHEMA)


def current_inputs(inputs: Tables, store: Store) -> Tables:
    """Return the input tables with the store's updates applied. Raises if a load is unfinished."""
    LoadLog(store).require_finished()
    overrides = {
        name: stack(
            [
                inputs[name],
                store.read_parts(name, "batch_id", batch_ids, to_ddl(schema)),
            ]
        )
        for name, schema in STAGE_TABLES.items()
        if (batch_ids := store.parts(name, "batch_id"))
    }
    for table in (open_rates_table(store), open_aliases_table(store)):
        if table.version() is not None:
            overrides[table.name] = table.read()
    return ChainMap(overrides, inputs)

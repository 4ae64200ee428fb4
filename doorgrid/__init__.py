"""Standardize, geocode and grid the addresses of large administrative registers with Spark."""

from doorgrid.operators.cells import with_cells
from doorgrid.operators.standardize import AddressFields, standardize_address
from doorgrid.plans.stages import RunOptions, resume, run_all_registers
from doorgrid.registers import AddressColumns, Scope
from doorgrid.session import build_session
from doorgrid.workspace import Workspace

__version__ = "0.1.0"

__all__ = [
    "AddressColumns",
    "AddressFields",
    "RunOptions",
    "Scope",
    "Workspace",
    "build_session",
    "resume",
    "run_all_registers",
    "standardize_address",
    "with_cells",
]

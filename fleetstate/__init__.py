"""fleetstate: analytics over the coordination data of a fleet of stream-processing workers.

Every operator is a plain function from DataFrames to DataFrames. Registries are immutable
snapshots; command logs go in and new snapshots, per-command outcomes, audit history and
messages come out. Jobs that read a folder of tables live in :mod:`fleetstate.plans`.
"""

__version__ = "0.1.0"

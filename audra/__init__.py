"""audra: contract-driven payment auditing on Spark DataFrames.

The library ingests raw (bronze) person, membership, permit and payment tables,
standardises them into one-row-per-key silver views, builds a gold payment
fact with audit flags plus monthly aggregates, runs declared data-quality
checks with warning and blocking severities, keeps type-2 permit history and
handles erasure requests.  Every parameter that the business rules need lives
in one :class:`audra.contract.Contract`.
"""

from audra.contract import Contract, DEFAULT_CONTRACT

__all__ = ["Contract", "DEFAULT_CONTRACT"]

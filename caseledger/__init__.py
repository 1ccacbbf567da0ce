"""caseledger: billing, catalog reconciliation and document jobs for a multi-tenant
e-discovery platform, written as Spark DataFrame functions.

Every tenant table carries ``workspace_id``; every job processes all workspaces in one
Spark plan, and every tenant join or grouping includes ``workspace_id`` because artifact
ids are only unique within one workspace.

Layout:

- ``functions``: column helpers (text folding, gigabytes, translation units, sorted
  lists, XML payloads).
- ``sources``: declared table schemas, batch and stream readers, versioned writers and
  the audit-record landing job.
- ``operators``: one pure ``DataFrame -> DataFrame`` function per step of each job.
- ``plans``: whole runs that compose operators and publish their outputs.
- ``streaming``: continuously maintained versions of the metering and audit queries.
- ``session``: the Spark settings the jobs are designed for; ``python -m caseledger``
  runs the publishing jobs from the command line.
"""

__version__ = "0.1.0"

"""On-demand lead pulls for a single branch, independent of the regional and monthly runs."""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from leadloom.errors import InputError
from leadloom.operators.quotas import PULL_TYPES, plan_requests
from leadloom.operators.radius import build_coverage_lookup
from leadloom.plans.pull import LeadPull
from leadloom.plans.pull_reports import build_fulfilment_report
from leadloom.rules import DEFAULT_RULES, Rules
from leadloom.sources.scratch import materialize
from leadloom.sources.tables import Tables


class BranchRun(NamedTuple):
    """A branch's leads, and the requested and delivered counts for each of its targets."""

    leads: DataFrame
    fulfilment: DataFrame


class BranchPull(LeadPull):
    """A lead pull for one branch, using the given pull type instead of its region's."""

    def __init__(
        self, tables: Tables, branch_id: int, pull: str, rules: Rules = DEFAULT_RULES
    ):
        super().__init__(tables, rules, [pull])
        self._pull = pull
        self._is_branch = col("branch_id") == branch_id
        if pull not in PULL_TYPES:
            raise InputError(
                f"the kind of pull must be one of {PULL_TYPES}, not {pull!r}"
            )
        if tables.branches.where(self._is_branch).isEmpty():
            raise InputError(f"there is no branch {branch_id}")

    def _planned(self) -> DataFrame:
        plan = plan_requests(
            self.tables.branches, self.tables.targets, self.rules.budget
        )
        return plan.where(self._is_branch).withColumn("pull", lit(self._pull))

    @cached_property
    def reach(self) -> DataFrame:
        branch = self.tables.branches.where(self._is_branch)
        return build_coverage_lookup(
            branch, self.tables.zip_centroids, self.rules.radius_miles
        )


def run_branch_pull(
    tables: Tables, branch_id: int, pull: str, rules: Rules = DEFAULT_RULES
) -> BranchRun:
    """Pull one branch's leads. Quotas are still based on the headcount of all branches."""
    branch_pull = BranchPull(tables, branch_id, pull, rules)
    leads = materialize(branch_pull.leads())
    return BranchRun(leads, build_fulfilment_report(branch_pull.plan, leads))


def find_largest_branch(tables: Tables, rules: Rules = DEFAULT_RULES) -> int | None:
    """Return the ID of the branch with the most account managers, breaking ties by lowest ID.

    Only branches with a positive quota and a known ZIP centroid are considered.
    """
    plan = plan_requests(tables.branches, tables.targets, rules.budget)
    valid_requests = plan.where("quota > 0").join(
        tables.zip_centroids, "zip", "left_semi"
    )
    branches = tables.branches.join(valid_requests, "branch_id", "left_semi")
    return branches.agg(
        expr("min_by(branch_id, (-bigint(am_count), branch_id))")
    ).first()[0]

"""Lead selection that follows the vendor's paginated search."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leadloom.operators.paging import paginate, select_leads_by_page
from leadloom.operators.quotas import INTENT, REQUEST_KEY, TERRITORY
from leadloom.plans.pull import LeadPull
from leadloom.plans.screening import all_checks_pass
from leadloom.rules import DEFAULT_RULES, Rules


def paginate_search_results(
    search_results: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the search results within the page limit, with their ``page`` and ``position``.

    Territory results are paginated per request, and intent results per request and company.
    """

    def paginate_pull_type(
        pull_type: str, keys: list[str], page_size: int
    ) -> DataFrame:
        results = search_results.where(col("pull") == pull_type)
        return paginate(results, keys, ["contact_id"], page_size, pages=rules.max_pages)

    territory_pages = paginate_pull_type(TERRITORY, REQUEST_KEY, rules.page_size)
    intent_pages = paginate_pull_type(
        INTENT, [*REQUEST_KEY, "company_id"], rules.company_page_size
    )
    return territory_pages.unionByName(intent_pages)


def select_paged_leads(pull: LeadPull) -> DataFrame:
    """Select leads page by page, as a pull that pays to enrich only the contacts it picks."""
    candidates = pull.candidates.select(
        *REQUEST_KEY,
        "pull",
        "contact_id",
        "company_id",
        "title_score",
        pull.promising.alias("promising"),
        all_checks_pass(pull.tests.values()).alias("deliverable"),
    )
    prescreened = paginate_search_results(candidates, pull.rules).where("promising")
    return select_leads_by_page(
        prescreened.join(pull.requests.select(*REQUEST_KEY, "quota"), REQUEST_KEY)
    )

"""Product analytics on Spark: a CRM warehouse, its KPIs and an onboarding funnel study."""

__version__ = "0.1.0"

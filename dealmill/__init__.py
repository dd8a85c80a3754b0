"""Revenue analytics on Spark: CRM, call, marketing and product feeds to marts, reports and outreach."""

__version__ = "0.1.0"

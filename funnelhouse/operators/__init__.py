"""Generic DataFrame operators with no account, deal or funnel logic.

All operators return exact results and keep partitions balanced under heavy key skew.
"""

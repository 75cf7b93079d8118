"""Identity verification (KYC) onboarding funnel analysis: where applicants drop off, and why.

Events have no timestamp. They are ordered by event_id, and rows with the same ID are duplicates.
IDs and labels are compared exactly, without trimming or case folding.
"""

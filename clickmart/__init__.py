"""clickmart: cleaning, reconciliation and reporting for web-shop analytics on Spark.

Raw exports of a shop's hit-level sessions, analytics impressions, catalogue
and sales go in; a validated six-table clean model and business reports come
out. Everything is a DataFrame job that Catalyst plans and Spark distributes.
"""

"""Score the SQL that an assistant generated for users' questions, and publish the eligible queries.

The SQL is treated only as text and is never executed.
"""

"""Spark ML models for deal outcomes, ticket categories and the topics of unanswered questions."""

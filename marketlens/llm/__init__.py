"""Operators that turn crawled text, pages and chats into training data for language models."""

"""Tests for the corpus operators. All texts, chats and credentials are synthetic."""

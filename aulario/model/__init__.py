"""The dimensional model: clean records, locations, institutions and enrollment facts."""

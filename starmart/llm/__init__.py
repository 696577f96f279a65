"""Training-data operators: sharding, tokenising, privacy, archives, chat, de-duplication, quality and mixing."""

"""Distance chatbot jobs: intent classification, slot filling and question answering."""

from tallyard.llm.cli import main

main()

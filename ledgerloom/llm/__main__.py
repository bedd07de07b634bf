from ledgerloom.llm.cli import main

main()

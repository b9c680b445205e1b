from closingbell.cli import main

main()

from dropwise.cli import main

main()
